"""Audit the response log for API reliability and changes between consecutive reloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shopmill.functions.json_text import canonical_json
from shopmill.functions.times import truncate_to_day
from shopmill.operators.json_census import path_kinds
from shopmill.operators.json_records import explode_records
from shopmill.operators.ordered import preceding_non_null, next_value, ordered_window
from shopmill.operators.skew import has_hot_key
from shopmill.plans.catalog.cleaning import clean_products
from shopmill.plans.extraction.entities import parse_known_columns
from shopmill.plans.extraction.scans import (
    EMPTY,
    RESPONSE_KEY,
    SCAN_KEY,
    SHOP_ENDPOINT_KEY,
    accepted_pages,
    page_cutoff,
    page_ledger,
    record_id,
    summarize_scans,
)
from shopmill.plans.extraction.snapshots import REPLACING_STOPS

# Cleaned fields compared to detect a changed product.
COMPARED_FIELDS = ("name", "brand", "price", "stock", "stock_notification")


def api_error_rates(responses: DataFrame) -> DataFrame:
    """Count requests, shops, retries, throttled and failed requests per UTC day and endpoint."""
    requests = responses.select(
        *RESPONSE_KEY, "status", truncate_to_day("fetched_at").alias("day")
    ).distinct()
    return (
        requests.groupBy("day", "endpoint")
        .agg(
            count("*").alias("requests"),
            count_distinct("shop_id").alias("shops"),
            count_if(col("attempt") > 1).alias("retries"),
            count_if(col("status") == 429).alias("throttled"),
            count_if(~col("status").eqNullSafe(200)).alias("failed"),
        )
        .withColumn("failure_rate", col("failed") / col("requests"))
    )


def infer_record_schema(responses: DataFrame) -> DataFrame:
    """Count accepted records by endpoint, dotted field path and JSON type."""
    return path_kinds(page_cutoff(responses), ["endpoint"])


def pagination_duplicates(responses: DataFrame) -> DataFrame:
    """Find ids duplicated within a scan because page boundaries shifted during pagination.

    ``differs`` flags records whose content changed between occurrences, ignoring JSON formatting.
    Only a hash of each record's content is shuffled.
    """
    content_hash = xxhash64(canonical_json(col("record")))
    records = explode_records(page_cutoff(responses)).select(
        *SCAN_KEY, "page", record_id().alias("id"), content_hash.alias("content")
    )
    id_stats = records.groupBy(*SCAN_KEY, "id").agg(
        count("id").alias("copies"),
        F.min("page").alias("first_page"),
        F.max("page").alias("last_page"),
        (F.min("content") != F.max("content")).alias("differs"),
    )
    return id_stats.filter(col("copies") > 1)


def schema_drift(responses: DataFrame) -> DataFrame:
    """Detect JSON paths added, removed or retyped between a shop's complete, non-empty scans."""
    ledger = page_ledger(responses)
    has_schema = (col("stop_reason") == EMPTY) & (col("records") > 0)
    scans = _with_adjacent_runs(
        summarize_scans(ledger).filter(has_schema).select(*SCAN_KEY), ledger
    )
    path_types = path_kinds(accepted_pages(responses, ledger, scans), scans.columns)

    def collect_types(condition: Column) -> Column:
        types = array_join(sort_array(collect_set(when(condition, col("kind")))), ",")
        return nullif(types, lit(""))

    before = col("kinds_before")
    after = col("kinds_after")
    change = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("retyped")
    )
    return (
        _explode_comparison_sides(path_types.filter(col("kind") != "null"))
        .groupBy(*SHOP_ENDPOINT_KEY, "run_no", "path", "previous_run_no")
        .agg(
            collect_types(~col("is_after")).alias("kinds_before"),
            collect_types(col("is_after")).alias("kinds_after"),
        )
        .filter(~before.eqNullSafe(after))
        .select(
            *SHOP_ENDPOINT_KEY,
            "run_no",
            "path",
            "previous_run_no",
            change.alias("change"),
            before,
            after
        )
    )


def snapshot_overwrite_losses(responses: DataFrame) -> DataFrame:
    """Count the ids lost and gained by each overwrite of a shop's snapshot rows.

    A large loss with the stop reason ``http_error`` indicates an incomplete reload.
    """
    ledger = page_ledger(responses)
    overwrite_scans = summarize_scans(ledger).filter(
        col("stop_reason").isin(*REPLACING_STOPS)
    )
    scans = _with_adjacent_runs(
        overwrite_scans.select(*SCAN_KEY, "stop_reason"), ledger
    )
    records = explode_records(accepted_pages(responses, ledger, scans))
    ids = records.select(
        *SCAN_KEY, "previous_run_no", "next_run_no", record_id().alias("id")
    )

    before, after = col("before"), col("after")
    metrics = {
        "ids_before": before,
        "ids_after": after,
        "lost": ~after,
        "gained": ~before,
    }
    counts = (
        _explode_comparison_sides(ids)
        .groupBy(*SCAN_KEY, "id")
        .agg(
            bool_or(~col("is_after")).alias("before"),
            bool_or("is_after").alias("after"),
        )
        .groupBy(*SCAN_KEY)
        .agg(
            *(
                count(when(cond, col("id"))).alias(name)
                for name, cond in metrics.items()
            )
        )
    )
    return (
        scans.dropna(subset="previous_run_no")
        .join(counts, SCAN_KEY, "left")
        .select(
            *SHOP_ENDPOINT_KEY, "run_no", "previous_run_no", "stop_reason", *metrics
        )
        .fillna(0, list(metrics))
    )


def snapshot_diff(responses: DataFrame) -> DataFrame:
    """Return products added, removed or changed between each shop's last two complete scans."""
    responses = responses.filter(col("endpoint") == "products")
    ledger = page_ledger(responses)
    complete_scans = _with_adjacent_runs(
        summarize_scans(ledger).filter(col("stop_reason") == EMPTY), ledger
    )
    last_two_scans = complete_scans.filter(isnull("next_run_no")).select(
        *SHOP_ENDPOINT_KEY,
        posexplode(array("previous_run_no", "run_no")).alias("side", "run_no")
    )
    records = parse_known_columns(
        accepted_pages(responses, ledger, last_two_scans), "products"
    )
    products = clean_products(records, keep=["shop_id", "side", "page", "pos"])

    def get_latest_record(side: int) -> Column:
        arrival_order = when(col("side") == side, struct("page", "pos"))
        return max_by(struct(*COMPARED_FIELDS), when(isnotnull("id"), arrival_order))

    old, new = col("old"), col("new")
    change = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_fields = [
        when(~old[name].eqNullSafe(new[name]), name) for name in COMPARED_FIELDS
    ]
    return (
        products.groupBy("shop_id", "id")
        .agg(get_latest_record(0).alias("old"), get_latest_record(1).alias("new"))
        .filter(~old.eqNullSafe(new))
        .select(
            "shop_id",
            "id",
            change.alias("change"),
            when(change == "changed", concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
            old["price"].alias("old_price"),
            new["price"].alias("new_price"),
            old["stock"].alias("old_stock"),
            new["stock"].alias("new_stock"),
        )
    )


def _with_adjacent_runs(scans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``previous_run_no`` and ``next_run_no``, dropping scans where both are null."""
    run_no = col("run_no")
    window_exprs = {
        "previous_run_no": preceding_non_null(run_no),
        "next_run_no": next_value(run_no),
    }
    # Scans are not materialized, so use their first pages as a proxy for skew detection.
    is_skewed = has_hot_key(ledger.filter("page = 1"), SHOP_ENDPOINT_KEY)
    windowed = ordered_window(
        scans, SHOP_ENDPOINT_KEY, ["run_no"], window_exprs, is_skewed
    )
    return windowed.dropna(how="all", subset=list(window_exprs))


def _explode_comparison_sides(df: DataFrame) -> DataFrame:
    """Emit each row as the "after" side of its run's comparison and the "before" side of the next.

    Grouping by ``run_no`` then combines both sides, avoiding a self-join and a second parse.
    """

    def build_side(before_col: str, after_col: str, is_after: bool) -> Column:
        return struct(
            col(before_col).alias("previous_run_no"),
            col(after_col).alias("run_no"),
            lit(is_after).alias("is_after"),
        )

    run_cols = ("previous_run_no", "run_no", "next_run_no")
    sides = array(
        build_side(*run_cols[:2], is_after=True),
        build_side(*run_cols[1:], is_after=False),
    )
    other_cols = [name for name in df.columns if name not in run_cols]
    return df.select(*other_cols, inline(sides)).dropna(
        subset=["previous_run_no", "run_no"]
    )
