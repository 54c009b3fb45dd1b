"""Jobs that index the data dictionary, search it, and route questions to lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from cropmart.functions.vectors import has_direction
from cropmart.mart.star import open_mart
from cropmart.search import catalogue, cell_index, dictionary, routing
from cropmart.search.dictionary import ANSWERS_PER_QUESTION
from cropmart.search.encoders import DEFAULT_ENCODER, Encoder, OnnxSentenceEncoder
from cropmart.storage.inputs import open_tables, read_table
from cropmart.storage.scratch import materialize
from cropmart.storage.warehouse import Warehouse
from cropmart.tables import (
    DATA_DICTIONARY,
    DICTIONARY_ENTRIES,
    SEARCH_QUESTIONS,
    TOOL_CALLS,
)


def index_dictionary(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Embed every description, overwrite the stored search index, and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    dictionary.write_index(
        warehouse, read_table(spark, input_dir, DICTIONARY_ENTRIES), encoder
    )
    return warehouse.read(DATA_DICTIONARY).select(
        "entry_id",
        "object_name",
        "description",
        array_size("embedding").alias("dimensions"),
        "embedding",
    )


def document_mart(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Build the search index from mart metadata: its views and the years covered per municipality and crop."""
    warehouse = Warehouse(spark, warehouse_dir)
    dictionary.write_index(
        warehouse, catalogue.describe_mart(open_mart(spark, input_dir)), encoder
    )
    return warehouse.read(DATA_DICTIONARY).select("object_name", "description")


def search_dictionary(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    question: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
    k: int = ANSWERS_PER_QUESTION,
) -> DataFrame:
    """Search the index for ``question``, or for all saved questions if omitted. Build the index first if missing."""
    source = open_tables(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(DATA_DICTIONARY):
        dictionary.write_index(warehouse, source.read(DICTIONARY_ENTRIES), encoder)
    if question is not None:
        return dictionary.ask(warehouse, question, encoder, k)
    return dictionary.search(warehouse, source.read(SEARCH_QUESTIONS), encoder, k)


def embed_with_pretrained_model(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Index the dictionary with a pretrained sentence encoder and return matches for the saved questions."""
    warehouse_root = Warehouse(spark, warehouse_dir).root
    encoder = OnnxSentenceEncoder(model_dir)
    index_dictionary(spark, input_dir, warehouse_root, encoder)
    return search_dictionary(spark, input_dir, warehouse_root, encoder=encoder)


def store_dictionary_vectors(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate, round and store embeddings from an external model, and return each entry's validation status."""
    warehouse = Warehouse(spark, warehouse_dir)
    dictionary.store_delivered_vectors(
        warehouse, read_table(spark, input_dir, DICTIONARY_ENTRIES)
    )
    return dictionary.delivery_receipt(warehouse)


def nearest_dictionary_entries(
    spark: SparkSession, input_dir: str, k: int = ANSWERS_PER_QUESTION
) -> DataFrame:
    """Run an exact nearest-neighbor search for each saved question, using precomputed question and entry embeddings."""
    source = open_tables(spark, input_dir)
    questions = source.read(SEARCH_QUESTIONS).filter(has_direction(col("embedding")))
    return dictionary.closest_entries(questions, source.read(DICTIONARY_ENTRIES), k)


def approx_dictionary_search(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    k: int = ANSWERS_PER_QUESTION,
    reindex: bool = False,
) -> DataFrame:
    """Find approximate nearest neighbors for the saved questions, reusing a cell index to skip scoring most entries."""
    source = open_tables(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if reindex or not warehouse.has(cell_index.CELLS):
        cell_index.write_index(warehouse, source.read(DICTIONARY_ENTRIES))
    return cell_index.search(warehouse, source.read(SEARCH_QUESTIONS), k)


def route_questions(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and save a question router, and predict the follow-up lookup for every search in the tool log."""
    searches = materialize(
        routing.split_searches(read_table(spark, input_dir, TOOL_CALLS)), "searches"
    )
    router = routing.train_router(searches.filter(col("subset") == "train"))
    if router is not None:
        routing.save_router(Warehouse(spark, warehouse_dir), router)
    return routing.route(searches, router).drop("question")
