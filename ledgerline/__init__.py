"""ledgerline: a Spark batch and streaming engine for a daily payments load.

Source operations and exchange rates are staged by day (rows that break the
staging types go to reject tables), cleaned into a keyed detail layer, and
summarised into a daily per-currency mart of converted value, operation
counts and active sending accounts.  Every step is a DataFrame transformation
that Spark plans and distributes; reads and writes stay at the edges.
"""

__version__ = "0.1.0"
