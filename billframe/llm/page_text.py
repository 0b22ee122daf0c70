"""The main text of web pages by wrapper induction.

Pages of one host come from one template.  The trees of some of its pages are
matched node by node.  Texts that stay the same from page to page belong to the
template, and places where they vary are slots.  The slot that holds the article
gives the text of a page; menus, adverts and other company of the text are told by
their elements, names and links.  A page that doesn't fit its host's template is
read by a template of its own.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billframe.llm.page_tree import Slot, blocks, fold, match, parse_page
from billframe.session import new_work_dir

#: About so many pages of a host form its template; smaller hosts give all they have.
SAMPLE_PER_HOST = 12
#: Texts found on at least this share of a host's sampled pages, and on three or more, are constant.
CONSTANT_SHARE = 0.9
_LEAST_PAGES = 3
#: A slot belongs to the article if it holds this share of the varying text around it.
_MAIN_SHARE = 0.6
#: Elements that can hold a whole article; the neighbours of a long paragraph belong to the text as well.
_CONTAINERS = frozenset("center div section table tbody td tr".split())


def _digest(text: str) -> int:
    return zlib.crc32(text.encode(errors="replace"))


def _note_texts(page: Slot) -> None:
    """Enter the texts of a page into its slots."""
    owner = {}
    waiting = [page]
    while waiting:
        slot = waiting.pop()
        slot.pages = 1
        owner |= dict.fromkeys(map(id, slot.nodes), slot)
        waiting += slot.children
    for node, text, linked in blocks(page.nodes[0]):
        slot = owner.get(id(node))
        if slot is not None:
            slot.texts[_digest(text)] = 1
            slot.letters += len(text)
            slot.linked += min(linked, len(text))


def _merge(into: Slot, page: Slot, pairs: list) -> None:
    """Add a page's slots to the template; slots that the template lacks join it where they stand."""
    into.pages += page.pages
    into.letters += page.letters
    into.linked += page.linked
    for text, n in page.texts.items():
        into.texts[text] = into.texts.get(text, 0) + n
    partner = {id(theirs): (ours, inner) for ours, theirs, _, inner in pairs}
    place = 0
    for child in page.children:
        if id(child) in partner:
            ours, inner = partner[id(child)]
            _merge(ours, child, inner)
            place = into.children.index(ours) + 1
        else:
            into.children.insert(place, child)
            place += 1


def _varying(slot: Slot) -> int:
    """Letters in the slot and below it that may belong to an article: not of the template, and no lists of links."""
    if slot.aside:
        return 0
    own = slot.letters if 2 * slot.linked <= slot.letters and not (slot.texts and len(slot.constant) == len(slot.texts)) else 0
    return own + sum(map(_varying, slot.children))


def _find(slot: Slot, tag: str) -> list[Slot]:
    """The topmost slots of an element that hold text."""
    if slot.aside:
        return []
    if slot.key.split(".")[0] == tag:
        return [slot] if _varying(slot) or slot.children or slot.letters else []
    return [found for child in slot.children for found in _find(child, tag)]


def _choose_main(template: Slot) -> None:
    """Mark the slots that hold the article."""
    chosen = _find(template, "article") or _find(template, "main")
    if not chosen:
        slot = template
        while True:
            total = _varying(slot)
            largest = max((c for c in slot.children if c.key.split(".")[0] in _CONTAINERS), key=_varying, default=None)
            if largest is None or not total or _varying(largest) < _MAIN_SHARE * total:
                break
            slot = largest
        chosen = [slot]
    for slot in chosen:
        slot.main = True


def induce_template(pages: list[str]) -> Slot:
    """The template of some pages of a host."""
    template = None
    for html in pages:
        page = fold([parse_page(html)])
        _note_texts(page)
        if template is None:
            template = page
        else:
            _merge(template, page, match(template, page)[1])
    least = max(_LEAST_PAGES, CONSTANT_SHARE * len(pages))
    waiting = [template]
    while waiting:
        slot = waiting.pop()
        slot.constant = frozenset(text for text, n in slot.texts.items() if n >= least)
        waiting += slot.children
    _choose_main(template)
    return template


def _packed(slot: Slot) -> tuple:
    return slot.key, slot.main, tuple(slot.constant), tuple(map(_packed, slot.children))


def _unpacked(packed: tuple) -> Slot:
    slot = Slot(packed[0])
    slot.main, slot.constant, slot.children = packed[1], frozenset(packed[2]), list(map(_unpacked, packed[3]))
    return slot


@lru_cache(maxsize=1000)
def _load_template(packed: bytes) -> Slot:
    return _unpacked(pickle.loads(packed))


def _place(page: Slot, pairs: list, template: Slot) -> bool:
    """Tell the nodes of a page their slots in the template; true if an article's slot is among them."""
    for node in page.nodes:
        node.slot = template
    return any([template.main, *(_place(theirs, inner, ours) for ours, theirs, _, inner in pairs)])


def _read(page: Slot) -> list[str]:
    """The blocks within the article's slots."""
    found: list[tuple[str, bool]] = []

    def walk(node, inside: bool, constant: frozenset[int]) -> None:
        if node.slot is not None:
            inside, constant = inside or node.slot.main, node.slot.constant
        owners[id(node)] = inside, constant
        for part in node.parts:
            if not isinstance(part, str):
                if part.aside:
                    part.parts = []
                walk(part, inside, constant)

    owners: dict[int, tuple[bool, frozenset[int]]] = {}
    walk(page.nodes[0], False, frozenset())
    for node, text, _ in blocks(page.nodes[0]):
        inside, constant = owners[id(node)]
        if inside:
            found.append((text, bool(constant) and _digest(text) in constant))
    # An article that is mostly the same on all pages is a copy and not the template.
    fixed, total = sum(len(t) for t, same in found if same), sum(len(t) for t, _ in found)
    return [t for t, same in found if not same or 2 * fixed > total]


def extract_text(html: str, template: Slot | None) -> str:
    """The main text of a page, one line for each block; empty if there is none."""
    page = fold([parse_page(html)])
    if template is None or not _place(page, match(template, page)[1], template):
        _note_texts(page)
        _choose_main(page)
        waiting = [page]
        while waiting:
            slot = waiting.pop()
            for node in slot.nodes:
                node.slot = slot
            waiting += slot.children
    return "\n".join(_read(page))


def host_of(url: str | Column) -> Column:
    """The host of an address in lower case; null if it has none."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def learn_templates(pages: DataFrame, per_host: int = SAMPLE_PER_HOST) -> DataFrame:
    """``host`` and ``template`` of every host, from about ``per_host`` of its pages, chosen by a hash of their ids."""
    spark = pages.sparkSession
    folder = new_work_dir(spark, "templates")
    rows = pages.select(host_of("url").alias("host"), "html", F.xxhash64("page_id", "url").alias("_hash")).where(F.col("host").isNotNull())
    # Written tables have a known size, so that small ones go to the pages, which then needn't be shuffled.
    rows.groupBy("host").count().write.parquet(f"{folder}/hosts")
    sizes = spark.read.parquet(f"{folder}/hosts")
    place = F.pmod("_hash", F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = rows.join(sizes, "host").where(place * F.col("count") < per_host).dropDuplicates(["host", "_hash"])

    def learn(key: tuple, table: pa.Table) -> pa.Table:
        ordered = table.sort_by("_hash").column("html").to_pylist()
        packed = pickle.dumps(_packed(induce_template([html or "" for html in ordered])))
        return pa.table({"host": [key[0].as_py()], "template": pa.array([packed], pa.binary())})

    learnt = sample.select("host", "_hash", "html").groupBy("host").applyInArrow(learn, "host string, template binary")
    learnt.write.parquet(f"{folder}/templates")
    return spark.read.parquet(f"{folder}/templates")


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Null and empty pages have an empty text, and so have pages without any text of
    their own.  A page without a host is read by itself.  Repeated rows give
    repeated results, an empty table gives an empty one, and other columns are not
    read.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    templates = learn_templates(pages).withColumnRenamed("host", "_host")
    rows = pages.select("page_id", "url", "html").join(templates, host_of("url") == F.col("_host"), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            texts = [
                extract_text(html, _load_template(packed) if packed else None) if html else ""
                for html, packed in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return rows.select("page_id", "url", "html", "template").mapInArrow(run, f"page_id {kind}, url string, text string")


def extract_stored_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all stored pages and its length in characters."""
    texts = extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
