"""Customer clustering queries, using either newly fitted models or the predefined centres."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.clustering import (
    features,
    given_centres,
    kmeans,
    reports,
    silhouette,
    stability,
    validation,
)
from tillwise.clustering.centres import CENTRE_COLUMNS
from tillwise.clustering.features import FEATURES, LOG_FEATURES
from tillwise.clustering.model import ClusterModel
from tillwise.distributed.workspace import new_scratch_dir, run_concurrently
from tillwise.functions.money import money_as_double
from tillwise.operators import cleaning, rfm
from tillwise.queries import inputs
from tillwise.sources import tables


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_cluster_features(inputs.metrics(spark, data_dir))


def _load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customer features, labelled with their segment and nearest predefined cluster."""
    customer_features = features.build_cluster_features(
        inputs.customers(spark, data_dir)
    )
    return given_centres.assign_nearest_centre(customer_features)


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's log-transformed recency, frequency and monetary value."""
    log_metrics = features.valid_log_features(inputs.metrics(spark, data_dir))
    return log_metrics.select("customer_id", *LOG_FEATURES)


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's log-transformed and standardized features."""
    return _load_features(spark, data_dir).select(
        "customer_id", *LOG_FEATURES, *FEATURES
    )


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's features and cluster from the best of ten k-means fits with k=4."""
    return kmeans.kmeans_clusters(
        _load_features(spark, data_dir).select("customer_id", *FEATURES)
    )


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centres, inertia and silhouette score for k from 2 to 8, for the elbow method."""
    return validation.kmeans_sweep(_load_features(spark, data_dir))


def best_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each k from 2 to 8 by silhouette score."""
    return validation.best_cluster_count(kmeans_sweep(spark, data_dir))


def best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of clusters with the highest silhouette score."""
    return validation.best_k(kmeans_sweep(spark, data_dir))


def segment_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the k-means sweep and clustered customers, and summarize the four clusters."""
    validation_result = validation.validate_segments(inputs.customers(spark, data_dir))
    results = {
        "kmeans_sweep": validation_result.sweep,
        "customers": money_as_double(validation_result.customers),
        "clusters": validation_result.clusters,
    }
    return tables.write_tables(results, new_scratch_dir(spark, "segment-validation"))[
        "clusters"
    ]


def nearest_centre_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's nearest predefined centre and the distance to it."""
    assignments = given_centres.assign_nearest_centre(_load_features(spark, data_dir))
    return assignments.select("customer_id", "cluster", "distance")


def kmeans_from_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the current customers, initialized with the predefined centres."""
    return given_centres.kmeans_from_given_centres(_load_features(spark, data_dir))


def kmeans_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with a separate k-means model per country."""
    metrics = rfm.country_metrics(inputs.load_clean_lines(spark, data_dir))
    return given_centres.kmeans_by_country(
        features.build_cluster_features(metrics, by="country")
    )


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inertia of each predefined cluster and each value segment."""
    return reports.cluster_inertia(
        _load_labelled_features(spark, data_dir), ["cluster", "segment"]
    )


def sampled_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the predefined clusters on up to 1,000 sampled customers."""
    return silhouette.silhouette(
        given_centres.assign_nearest_centre(_load_features(spark, data_dir))
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each value segment over all customers."""
    return silhouette.group_silhouette(
        _load_labelled_features(spark, data_dir), "segment"
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean RFM metrics of each predefined cluster."""
    return reports.cluster_profile(_load_labelled_features(spark, data_dir))


def segment_cluster_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each value segment in each predefined cluster."""
    return reports.segment_cluster_crosstab(_load_labelled_features(spark, data_dir))


def segment_cluster_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether more than half of each value segment falls in one predefined cluster."""
    return reports.segment_cluster_agreement(_load_labelled_features(spark, data_dir))


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cluster stability (k=4) across seeds and resamples, and find unstable assignments."""
    return stability.cluster_stability(_load_features(spark, data_dir))


def saved_cluster_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the history, then load it to score customers on history plus feed."""
    raw_lines = tables.invoice_lines(spark, data_dir)
    bounds = cleaning.price_bounds(raw_lines)
    history = cleaning.clean_transactions(raw_lines, bounds)
    new_sales = cleaning.deduplicate_sales(tables.invoice_feed(spark, data_dir), bounds)
    model_path = new_scratch_dir(spark, "cluster-model")
    _, current_metrics = run_concurrently(
        spark,
        lambda: ClusterModel.fit(rfm.rfm_metrics(history)).save(spark, model_path),
        lambda: rfm.rfm_metrics(
            history.unionByName(new_sales, allowMissingColumns=True)
        ),
    )
    scored = ClusterModel.load(spark, model_path).score(current_metrics)
    return scored.select("customer_id", *FEATURES, "cluster", *CENTRE_COLUMNS)
