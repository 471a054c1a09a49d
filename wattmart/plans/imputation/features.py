"""Feature engineering for the MW models: attribute cleaning, labels, features and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import is_true, alias_columns
from wattmart.functions.numbers import feature_number
from wattmart.functions.text import empty_to_null, is_state_code, stripped
from wattmart.operators.conform import add_missing_columns
from wattmart.operators.encoding import FeatureSpec, OneHotFeatureEncoder
from wattmart.operators.sampling import assign_fold
from wattmart.plans.ingest.raw import FACILITIES
from wattmart.plans.staging.operating import is_operating
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import checkpoint_dataframe

FOLDS = 5

SITE_CATEGORIES = (
    "purpose",
    "power_source",
    "cooling_type",
    "cooling_source",
    "dedicated_power_plant",
)
NUMERIC_STRING_COLUMNS = (
    "property_size_acres",
    "number_of_generators",
    "number_of_buildings",
)

# Reported MW and the source's size ranks are excluded from the features to prevent target leakage.
DESIGN = FeatureSpec(
    key="facility_id",
    label="label",
    numeric=("facility_size_sqft", *NUMERIC_STRING_COLUMNS, "lat", "long"),
    categorical=("state", *SITE_CATEGORIES),
)

_TEXT_COLUMNS = ("state", "status", "status_detail", *SITE_CATEGORIES)
_SIZE_COLUMNS = (
    "facility_size_sqft",
    *NUMERIC_STRING_COLUMNS,
    "mw_high",
    "sizerank",
    "sizerank_numeric",
)
_STANDARD_COLUMNS = {
    name: FACILITIES.columns[name]
    for name in ("facility_id", *_TEXT_COLUMNS, "lat", "long", *_SIZE_COLUMNS)
}


def standardize_attributes(raw_df: DataFrame) -> DataFrame:
    """Clean raw facility attributes, keeping rows with an ID and a state code. Missing columns are added as nulls."""
    return (
        add_missing_columns(raw_df, _STANDARD_COLUMNS)
        .select(*_STANDARD_COLUMNS)
        .withColumns({name: stripped(name) for name in _TEXT_COLUMNS})
        .filter(F.isnotnull("facility_id") & is_state_code("state"))
        .withColumns(
            {
                "state": F.upper("state"),
                **{name: feature_number(name) for name in NUMERIC_STRING_COLUMNS},
            }
        )
    )


def facility_features(raw_df: DataFrame) -> DataFrame:
    """Build features for operating facilities. Rows with positive MW form the training set, with label ln(1 + MW)."""
    operating_df = standardize_attributes(raw_df).filter(is_operating())
    is_train = is_true(operating_df.mw_high > 0)
    categorical_cols = {
        name: F.coalesce(empty_to_null(name), F.lit("UNKNOWN"))
        for name in DESIGN.categorical
    }
    return operating_df.select(
        "facility_id",
        is_train.alias("is_train"),
        "mw_high",
        F.when(is_train, F.log1p("mw_high")).alias("label"),
        *DESIGN.numeric,
        *alias_columns(**categorical_cols),
        "sizerank",
        "sizerank_numeric",
    )


def landed_features(workspace: Workspace) -> DataFrame:
    """Build features from the landed facility file."""
    return facility_features(FACILITIES.raw_rows(workspace.input("facility_rows")))


def training_rows(features_df: DataFrame, seed: int) -> DataFrame:
    """Return the training rows with a ``fold`` column that depends only on the facility ID and the seed."""
    return features_df.filter("is_train").withColumn(
        "fold", assign_fold(DESIGN.key, FOLDS, seed)
    )


def standardize_facilities(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Clean the raw facilities' text and numeric attributes for modelling."""
    return standardize_attributes(
        FACILITIES.raw_rows(Workspace(spark, source_dir, run).input("facility_rows"))
    )


def imputation_features(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Split the operating facilities into training and prediction rows and build their label and features."""
    return landed_features(Workspace(spark, source_dir, run))


def assign_training_folds(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Assign training facilities to deterministic cross-validation folds shared by all candidate models."""
    workspace = Workspace(spark, source_dir, run)
    return training_rows(landed_features(workspace), workspace.run.seed).select(
        "facility_id", "fold"
    )


def encode_facility_features(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Save a vector of median-imputed and one-hot encoded features per facility, and return the vector entries."""
    workspace = Workspace(spark, source_dir, run)
    features_df = checkpoint_dataframe(landed_features(workspace))
    encoder = OneHotFeatureEncoder(features_df.filter("is_train"), DESIGN)
    workspace.together(
        lambda: workspace.snapshot("feature_names", encoder.feature_names()),
        lambda: workspace.snapshot(
            "feature_vectors",
            encoder.encode(features_df).select(DESIGN.key, "features"),
        ),
    )
    return encoder.entries(features_df)
