"""From delivered contacts to the model input: current rows, cleaning, codes, features.

The current-row table is written once and every later pass (means, modes, placeholder
signatures, replacement counts, scaling bounds) scans that compact table; the cleaned table
and the narrow model input are written too, so training and scoring never recompute them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.columns import (
    CATEGORICAL, CONTACT_COLUMNS, KEY, LABEL, LOAD_TIME, MODEL_FEATURES, NUMERIC, POLICY_ORDER)
from callscope.functions.expressions import col
from callscope.operators.clean import Cleaning, fit_cleaning
from callscope.operators.features import (
    CategoryCodes, MinMaxScaling, assemble, fit_category_codes, fit_min_max, keyed_split, row_index)
from callscope.sources.storage import materialize, publish, job_folder
from callscope.sources.tables import current_contacts, latest_of_each, read_table


#: What cleaning and the models read. Flows that return no other column write only these.
RECIPE_COLUMNS = (KEY, LOAD_TIME, LABEL, *NUMERIC, *POLICY_ORDER)


def contacts(spark: SparkSession, folder: str) -> DataFrame:
    """The contacts table as stored."""
    return read_table(spark, folder, "contacts")


def current_of(rows: DataFrame, columns: Sequence[str] = CONTACT_COLUMNS) -> DataFrame:
    """Each contact's latest delivered row, written once for the passes that follow."""
    return materialize(current_contacts(rows.select(*[col(c) for c in columns])), "current-contacts")


def current(spark: SparkSession, folder: str, columns: Sequence[str] = CONTACT_COLUMNS) -> DataFrame:
    """``current_of`` the stored contacts."""
    return current_of(contacts(spark, folder), columns)


@dataclass
class Prepared:
    """A cleaned table with its fitted cleaning and the model input built from it."""

    cleaned: DataFrame
    cleaning: Cleaning
    scaling: MinMaxScaling | None = None
    model_input: DataFrame | None = None


def clean(rows: DataFrame, outliers: bool = False, store: bool = True) -> Prepared:
    """Fit the cleaning recipe on ``rows`` and write the cleaned table, unless the caller stores the cleaned
    rows in another form."""
    cleaning = fit_cleaning(rows, outliers=outliers)
    cleaned = cleaning.transform(rows)
    return Prepared(materialize(cleaned, "cleaned-contacts") if store else cleaned, cleaning)


def model_input(cleaned: DataFrame, keys: Sequence[str] = (KEY,), split_parts: Sequence | None = None,
                features: Sequence[str] = MODEL_FEATURES, scaling: MinMaxScaling | None = None,
                split_column: DataFrame | None = None) -> tuple[DataFrame, MinMaxScaling]:
    """(keys..., features, scaled_features, y, bucket, split), written once for training and scoring.

    ``features`` packs the cleaned inputs in model order; ``scaled_features`` min-max
    scales them with bounds over all cleaned rows (or the given ``scaling``); the split is
    the keyed MD5 bucket of the key text.
    """
    scaling = scaling or fit_min_max(cleaned, features)
    parts = list(split_parts) if split_parts is not None else [col(KEY).cast("string")]
    table = keyed_split(cleaned, *parts).select(
        *[col(k) for k in keys], assemble(features).alias("features"),
        scaling.expression().alias("scaled_features"), col(LABEL).alias(LABEL), "bucket", "split")
    return materialize(table, "model-input"), scaling


def prepare(spark: SparkSession, folder: str, outliers: bool = False) -> Prepared:
    """Current contacts cleaned (optionally with outliers replaced), and their model input."""
    prepared = clean(current(spark, folder, RECIPE_COLUMNS), outliers=outliers)
    prepared.model_input, prepared.scaling = model_input(prepared.cleaned)
    return prepared


def clean_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Current contacts after mean fill, mode fill and the placeholder policy (27 columns)."""
    return clean(current(spark, folder)).cleaned.select(*[col(c) for c in CONTACT_COLUMNS])


def clean_contacts_with_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """``clean_contacts`` followed by one pass of three-sigma outlier replacement by the mean."""
    return clean(current(spark, folder), outliers=True).cleaned.select(*[col(c) for c in CONTACT_COLUMNS])


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-ranked codes of the seven categorical columns of cleaned contacts."""
    cleaned = clean(current(spark, folder, RECIPE_COLUMNS)).cleaned
    codes = fit_category_codes(cleaned, CATEGORICAL)
    return codes.transform(cleaned).select(KEY, *[f"{c}_index" for c in CATEGORICAL])


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """contact_id, the seven cleaned model inputs as an array, and the label."""
    cleaned = clean(current(spark, folder, RECIPE_COLUMNS)).cleaned
    return cleaned.select(KEY, assemble(MODEL_FEATURES).alias("features"), LABEL)


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """contact_id and the seven model inputs min-max scaled over all cleaned contacts."""
    cleaned = clean(current(spark, folder, RECIPE_COLUMNS)).cleaned
    return fit_min_max(cleaned, MODEL_FEATURES).transform(cleaned).select(KEY, "scaled_features")


def prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    """The narrow model input: raw and scaled feature arrays, label and keyed split."""
    return prepare(spark, folder).model_input.select(KEY, "features", "scaled_features", LABEL, "split")


def prepared_table(cleaned: DataFrame, scaling: MinMaxScaling | None = None, keys: Sequence[str] = (KEY,),
                   columns: Sequence[str] = CONTACT_COLUMNS, codes: CategoryCodes | None = None,
                   rows: DataFrame | None = None, finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Cleaned rows with category codes, feature arrays and a row index by the key.

    The row index, which sorts and stores the rows, comes first, so that codes and arrays are neither
    shuffled nor stored; each reader derives them from the stored rows. Codes and scaling that are not
    given are learned from these too. If ``cleaned`` lacks some of the
    ``columns``, ``finish`` makes the cleaned rows from ``rows`` (see ``row_index``).
    """
    needed = dict.fromkeys([*keys, *columns, *CATEGORICAL, *MODEL_FEATURES])
    ordered = row_index((cleaned if rows is None else rows).select(*[col(c) for c in needed]), list(keys), finish=finish)
    codes = codes or fit_category_codes(ordered, CATEGORICAL)
    scaling = scaling or fit_min_max(ordered, MODEL_FEATURES)
    table = (codes.transform(ordered)
             .withColumn("features", assemble(MODEL_FEATURES))
             .withColumn("scaled_features", scaling.expression()))
    return table.select("row_index", *[col(c) for c in columns],
                        *[f"{c}_index" for c in CATEGORICAL], "features", "scaled_features")


def prepared_contacts(spark: SparkSession, folder: str, prepared: Prepared, codes: CategoryCodes | None = None) -> DataFrame:
    """``prepared_table`` with all columns of the contacts that ``prepared`` was learned from.

    The columns that neither cleaning nor models read are shuffled and stored only here: one shuffle
    brings the deliveries of a contact together and puts the contacts in order.
    """
    return prepared_table(prepared.cleaned, prepared.scaling, codes=codes, rows=contacts(spark, folder),
                          finish=lambda rows: prepared.cleaning.transform(latest_of_each(rows)))


def export_prepared(prepared: DataFrame, root: str) -> str:
    """Write a prepared table as a CSV folder with a header, arrays as JSON text.

    The files are gzipped, to about an eighth of their text; CSV readers unpack them by their name.
    """
    text = prepared.withColumns({"features": F.to_json("features"), "scaled_features": F.to_json("scaled_features")})
    return publish(text, root, "csv", compression="gzip", header="true", escape='"', ignoreLeadingWhiteSpace="false",
                   ignoreTrailingWhiteSpace="false", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def export_prepared_contacts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the prepared table (codes, raw and scaled features, row index) as CSV; return it."""
    prepared = prepared_contacts(spark, folder, clean(current(spark, folder, RECIPE_COLUMNS), store=False))
    export_prepared(prepared, output or job_folder(spark, "export_prepared_contacts"))
    return prepared
