"""Queries for encoding, binning, scaling and feature engineering. Estimators are fitted on training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemill.operators.binning import EqualFrequencyBinner, EqualWidthBinner
from tablemill.operators.encoding import EncodeOrdinal, IndexEncoder, OneHotEncoder
from tablemill.operators.extraction import (
    AssembleVector,
    DeriveFeatures,
    PrincipalComponents,
    VectorComponents,
    rank_by_information_gain,
)
from tablemill.operators.scaling import (
    Affine,
    Log1p,
    MinMaxScaler,
    SquareRoot,
    StandardScaler,
    TransformNumeric,
)
from tablemill.operators.sparse import SparseAssembler
from tablemill.plans.recipes import RING_CLASS_STEP, build_cyclic_encoder
from tablemill.queries.inputs import fit_and_transform, get_training_rows
from tablemill.sources.tables import (
    MACHINE_FEATURES,
    SHELLFISH_MEASUREMENTS,
    BIOPSY_SCORES,
    VOTE_COLUMNS,
    WEATHER_FEATURES,
    Tables,
)

# Shellfish lengths are stored in millimetres divided by 200, and age in years is the ring count plus 1.5.
MILLIMETRES_PER_UNIT = 200.0
RINGS_TO_AGE_OFFSET = 1.5


def encode_ordinal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordinal-encode the car features using their declared levels; undeclared values become null."""
    tables = Tables(spark, sf_dir)
    spec = tables.catalog["cars"]
    return (
        EncodeOrdinal(spec.levels(spec.features))
        .transform(tables["cars"])
        .select("row_id", *spec.features)
    )


def encode_one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode shellfish sex using the categories seen in training, so that no ordering is implied."""
    encoded = fit_and_transform(
        OneHotEncoder("sex", "sex_hot"), Tables(spark, sf_dir)["shellfish"]
    )
    return encoded.select("row_id", "sex", "sex_hot")


def encode_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index vendors and high-cardinality model names by frequency, then decode the vendor index."""
    machines = Tables(spark, sf_dir)["machines"]
    outputs = {"vendor": "vendor_index", "model_name": "model_index"}
    vocabulary = IndexEncoder(tuple(outputs), outputs=outputs).fit(
        get_training_rows(machines)
    )
    indexed = vocabulary.transform(machines).select("row_id", *outputs.values())
    return vocabulary.decode(indexed, "vendor", "vendor_index", "vendor_decoded")


def encode_cyclic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply cyclic (sine/cosine) encoding to each fire's month and weekday."""
    tables = Tables(spark, sf_dir)
    encoder = build_cyclic_encoder(tables.catalog["fires"])
    return encoder.transform(tables["fires"]).select("row_id", *encoder.outputs)


def bin_equal_width(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin cycle time, memory and channels into ten equal-width bins; out-of-range values go to the end bins."""
    outputs = {name: f"{name}_bin" for name in ("myct", "mmax", "chmax")}
    binner = EqualWidthBinner(tuple(outputs), outputs=outputs)
    return fit_and_transform(binner, Tables(spark, sf_dir)["machines"]).select(
        "row_id", *outputs.values()
    )


def bin_equal_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin drought code, temperature and area by decile. Area gets fewer bins because half of its values are 0."""
    outputs = {name: f"{name}_bin" for name in ("dc", "temp_c", "area")}
    binner = EqualFrequencyBinner(tuple(outputs), outputs=outputs)
    return fit_and_transform(binner, Tables(spark, sf_dir)["fires"]).select(
        "row_id", *outputs.values()
    )


def bin_by_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin ring counts into three age classes, turning the regression target into a class label."""
    return RING_CLASS_STEP.transform(Tables(spark, sf_dir)["shellfish"]).select(
        "row_id", "rings", "ring_class"
    )


def transform_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply log, square-root and unit-conversion transforms to shellfish columns, then invert weights and rings."""
    transforms = {
        "whole_weight": Log1p(),
        "viscera_weight": SquareRoot(),
        "shell_length": Affine(factor=MILLIMETRES_PER_UNIT),
        "rings": Affine(offset=RINGS_TO_AGE_OFFSET),
    }
    outputs = dict(
        zip(transforms, ("log_weight", "root_viscera", "length_mm", "age_years"))
    )
    inverse_outputs = {
        "whole_weight": "weight_back",
        "viscera_weight": "viscera_back",
        "rings": "rings_back",
    }
    step = TransformNumeric(transforms, outputs)
    inverse_columns = [
        step.restored(name).alias(output) for name, output in inverse_outputs.items()
    ]
    return step.transform(Tables(spark, sf_dir)["shellfish"]).select(
        "row_id", *outputs.values(), *inverse_columns
    )


def normalize_min_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Min-max scale the machine features using the training range; unseen values may fall outside [0, 1]."""
    normalized = fit_and_transform(
        MinMaxScaler(MACHINE_FEATURES), Tables(spark, sf_dir)["machines"]
    )
    return normalized.select("row_id", *MACHINE_FEATURES)


def standardize_zscore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize the weather features to unitless z-scores using the training mean and standard deviation."""
    return fit_and_transform(
        StandardScaler(WEATHER_FEATURES), Tables(spark, sf_dir)["fires"]
    ).select("row_id", *WEATHER_FEATURES)


def derive_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive ratio, product, string-length and weekday features for each machine with overflow-safe expressions."""
    expressions = {
        "mean_memory": "(bigint(mmin) + mmax) / 2",
        "channel_ratio": "try_divide(chmax, chmin)",
        "clock_mhz": "try_divide(1000, myct)",
        "memory_channels": "bigint(mmax) * chmax",
        "name_length": "char_length(model_name)",
        "recorded_weekday": "weekday(recorded_at) + 1",
    }
    return (
        DeriveFeatures(expressions)
        .transform(Tables(spark, sf_dir)["machines"])
        .select("row_id", *expressions)
    )


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble the nine biopsy scores into a feature vector, null if any is missing. The sample code is excluded."""
    return (
        AssembleVector(BIOPSY_SCORES)
        .transform(Tables(spark, sf_dir)["biopsies"])
        .select("row_id", "features")
    )


def assemble_sparse_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble the six numeric features, vendor and model name into a sparse vector, one slot per training category."""
    assembler = SparseAssembler(MACHINE_FEATURES, ["vendor", "model_name"])
    assembled = fit_and_transform(assembler, Tables(spark, sf_dir)["machines"]).select(
        "row_id", "features.*"
    )
    return assembled.toDF("row_id", "n_features", "feature_indices", "feature_values")


def select_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the vote columns by information gain with respect to party and mark the top five as selected."""
    return rank_by_information_gain(
        get_training_rows(Tables(spark, sf_dir)["ballots"]),
        VOTE_COLUMNS,
        "party",
        keep=5,
    )


def project_pca(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project the seven highly correlated shellfish measurements onto their top three principal components."""
    projected = fit_and_transform(
        PrincipalComponents(SHELLFISH_MEASUREMENTS, 3),
        Tables(spark, sf_dir)["shellfish"],
    )
    return projected.select("row_id", "pc1", "pc2", "pc3")


def project_pca_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit PCA on all embeddings and project each onto the top eight components; incomplete embeddings yield null."""
    embeddings = Tables(spark, sf_dir)["embeddings"]
    return (
        VectorComponents("embedding", 8)
        .fit(embeddings)
        .transform(embeddings)
        .select("vec_id", "components")
    )
