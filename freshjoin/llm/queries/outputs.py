"""Jobs that produce output datasets: web archives, a weighted source mix, and token files."""

from pyspark.sql import DataFrame, SparkSession

from freshjoin.llm.capture_index import index_captures
from freshjoin.llm.mixing import assign_cyclic_weights, mix_sources
from freshjoin.llm.queries.tables import read_table
from freshjoin.llm.token_store import index_tokens, resolve_tokenizer_path, write_tokens
from freshjoin.llm.warc import write_archives
from freshjoin.sources.folder import Folder
from freshjoin.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER = "byte_bpe_50k.json"

PAGE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
           if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS response
    FROM (SELECT page_id, coalesce(html, '') AS html FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
       if(response = page_id, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM payloads
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return their capture index."""
    folder = create_scratch_folder(spark, "archive")
    write_archives(read_table(spark, data_dir, "pages"), folder, min_revisit_bytes=1000)
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index_captures(folder).select(*record_columns, "url_key", "position")


def build_standard_mix(documents: DataFrame) -> DataFrame:
    """Build a mix with a budget of 1.5 times the corpus size, capped at two epochs per source."""
    weights = assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mix_sources(documents, weights, budget_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 3, 1, 2 and report each document's sampled word count."""
    mixed = build_standard_mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def store_tokens(documents: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write byte-level BPE ids to a new folder, by default in scratch space, and index them."""
    folder = folder or create_scratch_folder(documents.sparkSession, "tokens") / "orc"
    write_tokens(documents, folder, resolve_tokenizer_path(TOKENIZER), end_id=0)
    return index_tokens(folder)


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to ORC files and return each document's offset and checksum."""
    return store_tokens(read_table(spark, data_dir, "documents"))
