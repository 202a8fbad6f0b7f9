"""Read and write the collectors' landing zone: search responses as JSON Lines, deliveries as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.schemas import SEARCH_PAGES, TABLES

# Spark silently skips files more than maxFileAge older than the newest. This value effectively disables the limit.
UNLIMITED_FILE_AGE = f"{2**62}ms"


def read_landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per landed response, failing on malformed lines to avoid silently dropping a page."""
    return spark.read.schema(SEARCH_PAGES).option("mode", "FAILFAST").json(path)


def write_landed_pages(pages: DataFrame, path: str) -> None:
    """Write archived responses to a new folder in their original landing format."""
    pages.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)


def stream_deliveries(
    spark: SparkSession, landing_path: str, table_name: str
) -> DataFrame:
    """Return a streaming DataFrame of the ``search_pages`` or ``search_hits`` arriving under ``landing_path``.

    A delivery is a folder of Parquet files that is written elsewhere and then moved in. All its
    files therefore arrive in the same micro-batch, so a multi-file run is never split across batches.
    """
    reader = spark.readStream.schema(TABLES[table_name]).options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(landing_path)
