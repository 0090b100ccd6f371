"""Features computed from the training period only, to prevent data leakage from later picks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartclock.operators.frequencies import RarityThresholds
from cartclock.operators.skew import join_lookup
from cartclock.workspace import materialize


@dataclass(frozen=True)
class TrainingHistory:
    """Lookup tables of the pick count per article and the box types seen in the training data."""

    articles: DataFrame
    box_types: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "TrainingHistory":
        """Count articles and box types in one scan. Neither table is collected to the driver."""
        grouped = train_df.groupingSets(
            [["art_id"], ["box_type"]], "art_id", "box_type"
        )
        counts_df = materialize(grouped.agg(F.count("*").alias("art_amount")))
        articles_df = counts_df.filter(F.isnotnull("art_id")).drop("box_type")
        box_types_df = counts_df.filter(F.isnotnull("box_type")).select(
            "box_type", F.lit(True).alias("_known")
        )
        return cls(articles_df, box_types_df)

    def apply(
        self, picks: DataFrame, rarity: RarityThresholds = RarityThresholds()
    ) -> DataFrame:
        """Add ``art_amount`` (0 if unseen). Map rare and unseen articles to -1, and unseen box types to null."""
        with_counts_df = join_lookup(picks, self.articles, ["art_id"]).fillna(
            {"art_amount": 0}
        )
        replacements = {
            "art_id": rarity.collapsed("art_id"),
            "box_type": F.when(F.col("_known"), F.col("box_type")),
        }
        return (
            join_lookup(with_counts_df, self.box_types, ["box_type"])
            .withColumns(replacements)
            .select(*picks.columns, "art_amount")
        )
