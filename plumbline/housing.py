"""Settings for the home sales dataset used by the built-in jobs."""

from plumbline.settings import (
    Features,
    QualityRules,
    ReviewSettings,
    RunSettings,
    TransformSettings,
)

# Numeric home attributes, in the column order of the raw feed.
ATTRIBUTE_COLUMNS = (
    "bedrooms",
    "bathrooms",
    "sqft_living",
    "sqft_lot",
    "floors",
    "waterfront",
    "view",
    "condition",
    "sqft_above",
    "sqft_basement",
    "yr_built",
    "yr_renovated",
)
TEXT_COLUMNS = ("street", "city", "statezip", "country")
RAW_NUMERIC_COLUMNS = ("price", *ATTRIBUTE_COLUMNS)
RAW_COLUMNS = ("date", *RAW_NUMERIC_COLUMNS, *TEXT_COLUMNS)

QUALITY_RULES = QualityRules(
    required=RAW_COLUMNS,
    non_empty=RAW_COLUMNS,
    numeric=RAW_NUMERIC_COLUMNS,
    datetime=("date",),
    positive=("sqft_living", "sqft_lot", "sqft_above", "yr_built"),
    warn_non_positive=("price",),
    warn_constant={"country": "USA"},
)

TRANSFORM_SETTINGS = TransformSettings(
    target="price",
    date="date",
    compound="statezip",
    numeric=ATTRIBUTE_COLUMNS,
    categorical=("city",),
    drop=("street", "country", "statezip", "date"),
)

FEATURES = Features(
    "price",
    numeric=(*ATTRIBUTE_COLUMNS, *TRANSFORM_SETTINGS.date_parts),
    categorical=("city", "state"),
)
MODEL_NUMERIC_COLUMNS = (*FEATURES.numeric, FEATURES.target)

REVIEW_SETTINGS = ReviewSettings(
    "city", "bedrooms", context=("city", "bedrooms", "bathrooms", "sqft_living")
)

RUN_SETTINGS = RunSettings(QUALITY_RULES, TRANSFORM_SETTINGS, FEATURES, REVIEW_SETTINGS)
