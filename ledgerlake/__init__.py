"""ledgerlake: sales reporting, audited data changes and table upkeep on Spark DataFrames."""

__version__ = "0.1.0"
