"""Machine learning plans. Predictive models score held-out data and return predictions alongside actual values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.models import estimates, normality, regimes, risk, similarity
from fleetgauge.models.neighbors import find_nearest_neighbors
from fleetgauge.operators.daily import compute_daily_peaks
from fleetgauge.plans import inputs

TRAINING_CUTOFF = date(2024, 7, 1)
HOLDOUT_CONDITION = "day(ts_date) IN (5, 10, 15, 20, 25, 30)"


def predict_bad_day(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a sensor's next reporting day will be bad."""
    return risk.predict_bad_day(inputs.clean(spark, data_dir), cutoff)


def infer_unknown_status(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate the probability that a reading is bad, so unlabeled readings need not default to good."""
    return risk.infer_unknown_status(
        inputs.read_valid_readings(spark, data_dir), cutoff
    )


def forecast_temperature(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each sensor's next daily peak temperature."""
    return estimates.forecast_temperature(
        inputs.read_valid_readings(spark, data_dir), cutoff
    )


def impute_humidity(
    spark: SparkSession, data_dir: str, holdout_condition: str = HOLDOUT_CONDITION
) -> DataFrame:
    """Impute missing daily humidity, and predict it on held-out days for model evaluation."""
    return estimates.impute_humidity(
        inputs.read_valid_readings(spark, data_dir), holdout_condition
    )


def anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised multivariate anomaly score for each daily row."""
    return normality.score_daily_anomalies(
        compute_daily_peaks(inputs.clean(spark, data_dir))
    )


def similar_sensors(
    spark: SparkSession, data_dir: str, num_neighbors: int = 5
) -> DataFrame:
    """Find each sensor's nearest neighbors by typical values, for peer comparison."""
    return find_nearest_neighbors(
        similarity.build_sensor_vectors(inputs.read_valid_readings(spark, data_dir)),
        num_neighbors,
    )


def cluster_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by their typical values."""
    return similarity.cluster_sensors(
        similarity.build_sensor_vectors(inputs.read_valid_readings(spark, data_dir))
    )


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each sensor's history by hidden state: idle, loaded or worn."""
    return regimes.detect_operating_regimes(inputs.read_valid_readings(spark, data_dir))
