"""Tests for Parquet compression of tables and intermediate results."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from barcast.sources.scratch import materialize
from barcast.sources.tables import TableLayout, Table, write_table


def test_tables_and_intermediate_results_use_zstd(spark, output):
    df = spark.range(100)
    partitioned_table = Table(spark, f"{output}/in_parts")
    partitioned_table.replace(df, TableLayout(["id"], "string(id % 2)"))
    for written_df in (
        materialize(df),
        write_table(df, f"{output}/whole"),
        partitioned_table.read(),
    ):
        footers = [
            pq.read_metadata(urlparse(file).path) for file in written_df.inputFiles()
        ]
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }
