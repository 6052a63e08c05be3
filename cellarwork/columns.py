"""Column names of the raw and clean review tables."""

# Raw export columns, in source order.
REVIEW_COLUMNS = (
    "country",
    "description",
    "designation",
    "points",
    "price",
    "province",
    "region_1",
    "region_2",
    "taster_name",
    "taster_twitter_handle",
    "title",
    "variety",
    "winery",
)

# Header names that export tools use for the row index column.
INDEX_COLUMNS = ("", "Unnamed: 0", "_c0", "index")

# Columns required for cleaning. A complete export also includes the title.
REQUIRED_COLUMNS = ("description", "points", "price", "variety", "winery")
CORE_COLUMNS = (*REQUIRED_COLUMNS, "title")

# Name columns that get a normalized ``<name>_norm`` column.
NAME_COLUMNS = (
    "country",
    "province",
    "region_1",
    "region_2",
    "variety",
    "winery",
    "taster_name",
    "designation",
    "title",
)

# Clean table columns, in schema order.
CLEAN_COLUMNS = (
    "country",
    "country_norm",
    "province",
    "province_norm",
    "region_1",
    "region_1_norm",
    "region_2",
    "region_2_norm",
    "variety",
    "variety_norm",
    "variety_canonical",
    "winery",
    "winery_norm",
    "designation",
    "designation_norm",
    "title",
    "title_norm",
    "taster_name",
    "taster_name_norm",
    "taster_twitter_handle",
    "description",
    "points",
    "price",
    "price_imputed",
    "price_winsor",
)

# Grouping keys for median imputation of missing prices.
PRICE_GROUP_COLUMNS = ("country_norm", "variety_norm")

# Structured features, in feature vector order.
NUMERIC_FEATURES = ("points", "price_winsor")
CATEGORICAL_FEATURES = ("country_norm", "variety_canonical", "province_norm")
