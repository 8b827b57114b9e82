"""Predefined queries over a folder of the standard tables (see ``barcast.schemas.TABLE_SCHEMAS``).

Every query takes ``(spark, sf_dir)`` and returns a DataFrame. Intermediate outputs are written to
a scratch folder; use ``barcast.plans`` to persist them. The ``*_SQL`` constants are equivalent
queries in plain DuckDB SQL, and the tests compare the results of the two.
"""
