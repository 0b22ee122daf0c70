"""The corpus pipeline over a small table made up here."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from billframe.session import shared_dir


def test_pipeline_drops_repeats_and_junk_and_leaves_one_table(spark, tmp_path):
    r = random.Random(0)
    words = ["the", "house", "of", "river", "and", "stone", "bridge", "old", "town", "market", "light", "garden", "winter", "morning"]

    def text(size: int) -> str:
        return " ".join(r.choice(words) + (r.choice(["", "", "", ",", "."])) for _ in range(size))

    good = [text(120) for _ in range(30)]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(good + [good[0], good[1] + " end", "too short", None, "", "# | " * 200])]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)] + [(i, 0, 0) for i in range(32, 36)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    before = set(os.listdir(shared_dir(spark)))
    result = corpus_pipeline.run(spark, str(tmp_path))
    got = result.collect()
    assert {x.doc_id for x in got} <= set(range(30)) and len({x.doc_id for x in got}) >= 20
    assert all(x.restored and x.n_pieces == len(x.ids) > 0 for x in got)
    assert all(len(x.others) == 9 for x in got)
    made = [f for f in set(os.listdir(shared_dir(spark))) - before if f.startswith(("corpus-", "rows-"))]
    assert len(made) == 1 and os.listdir(os.path.join(shared_dir(spark), made[0])) == ["stage-4"]
