"""Ad hoc analyses of caller-specified columns, combined into one long-format table."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartclock.operators import correlation, distributions, summaries
from cartclock.operators.frames import union_all, get_value_column
from cartclock.schema import DURATION
from cartclock.session import run_concurrently
from cartclock.sources.tables import create_small_df

FIGURES_SCHEMA = (
    "analysis string, segment string, item string, row_count bigint, value double"
)

_STATISTICS = {"mean": summaries.mean_duration, "median": summaries.median_duration}


@dataclass(frozen=True)
class GroupStatistic:
    """The 'mean' or 'median' duration, grouped by a column."""

    column: str
    statistic: str = "median"

    def __post_init__(self) -> None:
        if self.statistic not in _STATISTICS:
            raise ValueError(
                f"Unknown statistic {self.statistic!r}; choose from {', '.join(_STATISTICS)}"
            )

    def figures(self, picks: DataFrame) -> DataFrame:
        """Return one row per group."""
        stats_df = _STATISTICS[self.statistic](picks, self.column)
        return _select_figures(
            stats_df,
            self.statistic,
            self.column,
            "pick_count",
            f"{self.statistic}_seconds",
        )


@dataclass(frozen=True)
class CategoryShares:
    """The percentage of picks in each category, overall or within each ``segment``."""

    category: str
    segment: str | None = None

    def figures(self, picks: DataFrame) -> DataFrame:
        """Return one row per category, or per observed (segment, category) pair."""
        if self.segment is None:
            shares_df = distributions.category_shares(picks, self.category)
        else:
            shares_df = distributions.segment_shares(picks, self.segment, self.category)
        return _select_figures(
            shares_df,
            "share",
            self.category,
            "pick_count",
            "share_percent",
            self.segment,
        )


@dataclass(frozen=True)
class Histogram:
    """A histogram of a column with bins of ``width``, or ten equal-width bins if ``width`` is 0."""

    column: str
    width: float = 0

    def figures(self, picks: DataFrame) -> DataFrame:
        """Return one row per bin, with its lower edge as the value."""
        if self.width == 0:
            bins_df = distributions.equal_bin_histogram(picks, [self.column])
        else:
            bins_df = distributions.fixed_width_histogram(
                picks, [self.column], self.width, {DURATION: 6}
            )
        return _select_figures(bins_df, "histogram", "bin", "value_count", "lower_edge")


@dataclass(frozen=True)
class Correlations:
    """The absolute Pearson correlation of the duration with numeric columns and one-hot encoded text columns."""

    columns: Sequence[str]

    def figures(self, picks: DataFrame) -> DataFrame:
        """Return one row per numeric column or indicator variable."""
        text_cols = [
            name
            for name in self.columns
            if get_value_column(picks, name) == "text_value"
        ]
        numeric_cols = [name for name in self.columns if name not in text_cols]
        ranked_df = correlation.rank_by_correlation(
            picks, DURATION, numeric_cols, text_cols
        )
        return _select_figures(
            ranked_df, "correlation", "feature", "pair_count", "abs_correlation"
        )


Analysis = GroupStatistic | CategoryShares | Histogram | Correlations

_ANALYSIS_TYPES = {
    "group": GroupStatistic,
    "shares": CategoryShares,
    "histogram": Histogram,
    "correlations": Correlations,
}


def explore(picks: DataFrame, analyses: Iterable[Analysis | Mapping]) -> DataFrame:
    """Run analyses concurrently on materialized picks. Each skips rows with nulls in the columns it uses.

    An analysis may also be a mapping of its fields plus its ``kind``, for example parsed from JSON:
    ``{"kind": "histogram", "column": "weight", "width": 2}``.
    """
    spark = picks.sparkSession
    parsed_analyses = [
        _build_analysis(**analysis) if isinstance(analysis, Mapping) else analysis
        for analysis in analyses
    ]
    result_dfs = run_concurrently(
        spark, (partial(analysis.figures, picks) for analysis in parsed_analyses)
    )
    return union_all([create_small_df(spark, [], FIGURES_SCHEMA), *result_dfs])


def _build_analysis(kind: str, **fields: object) -> Analysis:
    if kind not in _ANALYSIS_TYPES:
        raise ValueError(
            f"Unknown kind of analysis {kind!r}; choose from {', '.join(_ANALYSIS_TYPES)}"
        )
    return _ANALYSIS_TYPES[kind](**fields)


def _select_figures(
    df: DataFrame,
    analysis_name: str,
    item_col: str,
    count_col: str,
    value_col: str,
    segment_col: str | None = None,
) -> DataFrame:
    return df.select(
        F.lit(analysis_name).alias("analysis"),
        (_format_label(df, segment_col) if segment_col else F.lit("")).alias("segment"),
        _format_label(df, item_col).alias("item"),
        F.col(count_col).alias("row_count"),
        F.col(value_col).alias("value"),
    )


def _format_label(df: DataFrame, column: str) -> Column:
    """Cast a column to string, formatting whole numbers without decimals."""
    value = F.col(column)
    if get_value_column(df, column) != "number_value":
        return value.cast("string")
    int_value = value.try_cast("bigint")
    return F.when(value == int_value, int_value.cast("string")).otherwise(
        value.cast("string")
    )
