"""Jobs and reports over a folder of settlement tables.

Each public function takes a ``SparkSession`` and the folder holding the
tables (``<base_dir>/<table>.parquet``) plus optional parameters, and returns
a lazy DataFrame.  Jobs that change tables write into a working store under
the session's checkpoint folder (see ``tapclear.plans.store``).
"""
