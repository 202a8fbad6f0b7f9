"""Ad version history, reconstructed from the feed because upserts overwrite earlier versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from jobtide.operators.dedup import ORDER_IN_RUN, keep_first
from jobtide.operators.joins import ROWS_PER_SHARD
from jobtide.operators.running import apply_skew_aware_window, with_preceding_aggregates
from jobtide.operators.validation import get_valid_records
from jobtide.schemas import CONTENT, HIT_KEY
from jobtide.sources.scratch import materialize, create_scratch_folder
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table

HISTORY = "history"

_EVENT_ORDER = ["ending", "run_id"]


def build_version_history(
    hits: DataFrame, rows_per_block: int = ROWS_PER_SHARD
) -> DataFrame:
    """Build an SCD Type 2 history with one row per ad version and its validity interval.

    A version spans consecutive observations with unchanged content. Hits are first deduplicated
    by ad and run. To handle skew, ads that appear in very many runs are processed in blocks.
    """
    valid_hits = get_valid_records(hits).select(
        "ad_id", *HIT_KEY, "fetched_at", struct(*CONTENT).alias("content")
    )
    observations = materialize(
        keep_first(valid_hits, ["ad_id", "run_id"], ORDER_IN_RUN).drop(*ORDER_IN_RUN),
        "seen",
    )
    end_markers = (
        observations.select("ad_id").distinct().withColumn("ending", lit(True))
    )
    events = observations.withColumn("ending", lit(False)).unionByName(
        end_markers, allowMissingColumns=True
    )
    changes = apply_skew_aware_window(
        events, ["ad_id"], _EVENT_ORDER, _detect_changes, rows_per_block
    )
    return changes.filter(col("version") > 0).select(
        "ad_id",
        "version",
        "ended.content.*",
        (col("place") - col("ended.place")).alias("runs"),
        col("ended.fetched_at").alias("valid_from"),
        col("fetched_at").alias("valid_to"),
    )


def _detect_changes(events: DataFrame) -> DataFrame:
    """Return content changes and end markers, each with the version it closes in the ``ended`` column."""
    increment = lit(1)
    run_content = struct("run_id", "content")
    numbered = with_preceding_aggregates(
        events,
        ["ad_id"],
        _EVENT_ORDER,
        sums={"place": increment},
        maxima={"previous": run_content},
    )
    changes = numbered.filter(~col("content").eqNullSafe(col("previous.content"))).drop(
        "previous"
    )
    version_start = struct("place", "fetched_at", "content")
    return with_preceding_aggregates(
        changes,
        ["ad_id"],
        _EVENT_ORDER,
        sums={"version": increment},
        maxima={"ended": version_start},
    )


def publish_history(hits: DataFrame, root: str) -> Store:
    """Write all ad versions to the ``history`` table under ``root``."""
    store = Store(hits.sparkSession, root)
    store.replace(HISTORY, build_version_history(hits))
    store.commit()
    return store


def posting_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the version history of every ad in the feed and read it back."""
    return publish_history(
        read_table(spark, data_dir, "search_hits"),
        create_scratch_folder(spark, "history"),
    ).read(HISTORY)
