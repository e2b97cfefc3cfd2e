"""tapclear: daily settlement and analysis of stored-value card payments on Apache Spark.

The library ingests downloaded card-transaction feeds into a ledger, pays merchants
their unsettled totals by numbered settlements, prints fixed-width bank payment files
and banking summaries, flags cards whose balance rose between consecutive uses, keeps
an audit of every batch run, and answers the reporting questions a settlement team
asks of that data.  Everything is expressed as DataFrame transformations so that
Catalyst plans the joins, aggregates and windows over Parquet tables of any size.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
