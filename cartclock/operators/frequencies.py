"""Frequency counts for order, article and tour ids, with rare-id collapsing and top-N encoding."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartclock.operators.frames import merge_on_keys
from cartclock.operators.ranking import top_n_per_group
from cartclock.operators.skew import join_lookup
from cartclock.schema import ID_COLUMNS, RARE_ID
from cartclock.sources.tables import create_small_df
from cartclock.workspace import materialize

COUNT_COLUMNS = {
    "los_order_id": "pick_amount_in_order",
    "art_id": "art_amount",
    "tour_id": "tour_amount",
}


@dataclass(frozen=True)
class RarityThresholds:
    """Pick counts that define a rare id: an exact match for orders, an inclusive maximum for articles and tours."""

    order: int = 1
    article: int = 50
    tour: int = 2

    def is_rare(self, id_column: str) -> Column:
        """Return a predicate that is true where the id is rare, based on its count column."""
        count = F.col(COUNT_COLUMNS[id_column])
        if id_column == "los_order_id":
            return count == self.order
        return count <= (self.article if id_column == "art_id" else self.tour)

    def collapsed(self, id_column: str) -> Column:
        """Return the id column with rare ids replaced by -1."""
        return F.when(self.is_rare(id_column), RARE_ID).otherwise(F.col(id_column))


def count_ids(df: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Count the rows per non-null value of each id column, returning id_column, id_value and pick_count."""
    ids_df = df.unpivot([], list(columns), "id_column", "id_value").filter(
        F.isnotnull("id_value")
    )
    return ids_df.groupBy("id_column", "id_value").agg(F.count("*").alias("pick_count"))


def with_frequencies(
    picks_df: DataFrame, columns: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Add the pick count for each id column, and drop picks with a null id.

    Column order matters: each id is counted over the picks where it and all preceding ids are non-null. An
    order's count therefore includes picks with a null article, but an article's count excludes picks with a
    null order. All counts are computed in a single scan.
    """
    masked_ids, all_ids_present = [], F.lit(True)
    for column in columns:
        masked_ids.append(F.when(all_ids_present, F.col(column)).alias(column))
        all_ids_present &= F.isnotnull(column)
    counts_df = materialize(count_ids(picks_df.select(*masked_ids), columns))

    enriched_df = picks_df.filter(all_ids_present)
    for column in columns:
        count_column = COUNT_COLUMNS[column]
        lookup_df = counts_df.filter(F.col("id_column") == column).select(
            F.col("id_value").alias(column), F.col("pick_count").alias(count_column)
        )
        enriched_df = join_lookup(
            enriched_df, lookup_df, [column], "inner", count_column=count_column
        )
    return enriched_df.select(
        *picks_df.columns, *(COUNT_COLUMNS[column] for column in columns)
    )


def collapse_rare_ids(
    df: DataFrame,
    thresholds: RarityThresholds = RarityThresholds(),
    columns: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Replace rare ids with -1 in the output of ``with_frequencies``. The count columns are unchanged."""
    return df.withColumns({column: thresholds.collapsed(column) for column in columns})


def summarise_rare_ids(
    df: DataFrame, thresholds: RarityThresholds = RarityThresholds()
) -> DataFrame:
    """Return one row per id column with its total and rare counts of distinct ids and of rows."""
    id_structs = (
        F.struct(
            F.lit(name).alias("id_column"),
            F.col(name).alias("id"),
            thresholds.is_rare(name).alias("rare"),
        )
        for name in ID_COLUMNS
    )
    id_counts_df = (
        df.select(F.inline(F.array(*id_structs)))
        .groupBy("id_column", "id", "rare")
        .count()
    )
    summary_df = id_counts_df.groupBy("id_column").agg(
        F.count("*").alias("id_count"),
        F.count_if("rare").alias("rare_ids"),
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.col("rare"), F.col("count"))).alias("rare_rows"),
    )
    id_columns_df = create_small_df(
        df.sparkSession, zip(ID_COLUMNS), "id_column string"
    )
    return merge_on_keys(["id_column"], id_columns_df, summary_df).fillna(0)


def get_top_ids(
    df: DataFrame, columns: Sequence[str], n: int = 100
) -> dict[str, list[int]]:
    """Return each column's ``n`` most frequent ids, sorted by id. Ties are broken by the smaller id."""
    order_by = [F.desc("pick_count"), "id_value"]
    top_rows = top_n_per_group(
        count_ids(df, columns), ["id_column"], order_by, n
    ).collect()
    return {
        column: sorted(row.id_value for row in top_rows if row.id_column == column)
        for column in columns
    }


def with_top_categories(
    df: DataFrame, top_ids: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Add ``top_<column>`` for each column in the result of ``get_top_ids``: the id if listed, otherwise -1."""
    return df.withColumns(
        {
            f"top_{column}": F.when(F.col(column).isin(*ids), F.col(column)).otherwise(
                RARE_ID
            )
            for column, ids in top_ids.items()
        }
    )
