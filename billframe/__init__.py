"""billframe: billing and bookkeeping analytics on Spark DataFrames.

The library prices sales and purchase documents, settles payments, and computes
balances, receivables and payables, VAT, profit and loss, period trends, cash
flow and stock valuation.  Every operator is a function from DataFrames to a
DataFrame; nothing is collected to the driver except single scalars such as a
default currency or the highest stored id.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
