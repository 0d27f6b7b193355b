"""Diagnostics for the least-squares intensity model: coefficients, residuals, backtests and per-state fits."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from emberline.functions.values import root_mean_square
from emberline.models.features import (
    LABEL,
    archive_features,
    county_month_features,
    feature_table,
)
from emberline.models.moments import LinearModel
from emberline.sources.shapefile import write_shapefile
from emberline.sources.storage import resolve_output_folder, write_parquet
from emberline.sources.tables import ATTRIBUTES, read_table, create_small_dataframe

# Minimum number of county-months needed to estimate nine coefficients reliably.
MIN_GROUPS = 30

_MODEL_COLUMNS = ", ".join(
    ["intercept double", *(f"per_{name} double" for name in ATTRIBUTES)]
)


def _model_values(model: LinearModel) -> list[float]:
    return [model.intercept, *(model.coefficients[name] for name in ATTRIBUTES)]


def _joined_residual() -> Column:
    """Compute the residual from the model coefficient columns joined to each row."""
    return expr(
        " - ".join(
            [LABEL, "intercept", *(f"per_{name} * {name}" for name in ATTRIBUTES)]
        )
    )


def intensity_model_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Return each attribute's coefficient for county-month intensity and the RMSE of a refit without it."""
    table = archive_features(spark, tables)
    moments = table.design.moments(table.rows)
    model = moments.fit()
    terms = [("intercept", model.intercept, None, None)] + [
        (
            name,
            weight,
            weight * moments.deviations[name],
            moments.rmse(moments.fit(without=[name])),
        )
        for name, weight in model.coefficients.items()
    ]
    return create_small_dataframe(
        spark,
        [(*term, moments.rmse(model)) for term in terms] if table.count else [],
        "term string, coefficient double, scaled_coefficient double, rmse_without double, rmse double",
    )


def residual_choropleth(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a county shapefile of mean residual and RMSE to show where the model under- or overpredicts."""
    table = archive_features(spark, tables)
    residual = col(LABEL) - table.design.moments(table.rows).fit().prediction()
    county_errors = table.rows.groupBy(col("county").alias("geoid")).agg(
        count("*").alias("group_count"),
        avg(residual).alias("mean_residual"),
        root_mean_square(residual).alias("rmse"),
    )
    layer = (
        read_table(spark, tables, "counties")
        .select("geoid", "name", "geometry")
        .join(county_errors, "geoid")
    )
    return write_shapefile(
        layer, resolve_output_folder(spark, output, "residuals"), "residuals"
    )


def yearly_backtest(
    spark: SparkSession, tables: str, min_groups: int = MIN_GROUPS
) -> DataFrame:
    """Evaluate each year with a model trained on all prior years, using the training mean as a baseline."""
    table = feature_table(
        county_month_features(spark, tables).where(col("year").isNotNull())
    )
    moments_by_year = table.design.moments_by(table.rows, "year")
    years = sorted(moments_by_year)
    cumulative_moments = accumulate(
        (moments_by_year[year] for year in years), initial=table.design.no_rows()
    )
    models = create_small_dataframe(
        spark,
        (
            (
                year,
                train_moments.count,
                float(train_moments.means[-1]),
                *_model_values(train_moments.fit()),
            )
            for year, train_moments in zip(years, cumulative_moments)
            if train_moments.count >= min_groups
        ),
        f"year int, train_groups bigint, past_mean double, {_MODEL_COLUMNS}",
    )
    return (
        table.rows.join(models, "year")
        .groupBy("year", "train_groups")
        .agg(
            count("*").alias("test_groups"),
            root_mean_square(_joined_residual()).alias("rmse"),
            avg(F.abs(_joined_residual())).alias("mae"),
            root_mean_square(col(LABEL) - col("past_mean")).alias("baseline_rmse"),
        )
    )


def state_intensity_models(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    min_groups: int = MIN_GROUPS,
) -> DataFrame:
    """Fit a model per state, write its coefficients to ``output``, and compare in-state RMSE with the national model."""
    county_states = read_table(spark, tables, "counties").select(
        col("geoid").alias("county"), "statefp"
    )
    table = feature_table(
        county_month_features(spark, tables).join(county_states, "county")
    )
    moments_by_state = table.design.moments_by(table.rows, "statefp")
    national_model = sum(moments_by_state.values(), table.design.no_rows()).fit()
    models = create_small_dataframe(
        spark,
        (
            (state, *_model_values(moments.fit()))
            for state, moments in moments_by_state.items()
            if moments.count >= min_groups
        ),
        f"statefp string, {_MODEL_COLUMNS}",
    )
    write_parquet(
        models.coalesce(1), resolve_output_folder(spark, output, "state-models")
    )
    national_rmse = root_mean_square(col(LABEL) - national_model.prediction())
    state_rmse = root_mean_square(_joined_residual())
    return (
        table.rows.join(models, "statefp", "left")
        .groupBy("statefp")
        .agg(
            count("*").alias("group_count"),
            national_rmse.alias("national_rmse"),
            # Cap at the national RMSE: a state's fit only exceeds it through floating-point error when the models coincide.
            when(state_rmse > national_rmse, national_rmse)
            .otherwise(state_rmse)
            .alias("state_rmse"),
        )
    )
