"""Jobs over a folder of Parquet tables that run each operator with its usual parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.boilerplate import remove_boilerplate
from eddy.llm.codes import compress
from eddy.llm.filter_audit import audit
from eddy.llm.jaccard import similar_groups
from eddy.llm.languages import fit_languages, languages
from eddy.llm.licences import find_licences
from eddy.llm.mixing import mix_sources
from eddy.llm.neighbours import near_duplicates, recall
from eddy.llm.packing import pack, word_count
from eddy.llm.storage import stored
from eddy.llm.topk import top_k
from eddy.llm.toxicity import ToxicityModel, fit_toxicity, toxicity
from eddy.llm.warc import read_warc, write_warc
from eddy.session import run_dir
from eddy.tables import table_path

#: Texts that score this much or more count as toxic.
TOXIC = 0.3
#: Share of the links between similar vectors that a search must find, or all pairs are compared.
LEAST_RECALL = 0.9
#: Shares of the training mix: a quarter for the web crawl, equal ones for the other known sources, and one for all unknown.
MIX = {"src0": 0.25} | {f"src{i}": 0.75 / 20 for i in range(1, 20)}


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 vectors nearest to every hundredth one, by inner product."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training batch of every document: batches of 65,536 words, padding included."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    lengths = stored(docs.select("doc_id", word_count("text").alias("words")), "document-lengths")
    return pack(lengths, F.col("words")).drop("words")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and list each page's record."""
    folder = run_dir(spark, "archives")
    write_warc(spark.read.parquet(table_path(data_dir, "pages")), folder)
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).cast("long")
    records = stored(read_warc(spark, folder).select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), F.col("type").alias("record_type"),
        number("refers_to").alias("refers_to"), F.substring_index("digest", ":", -1).alias("digest")), "archive-records")
    responses, revisits = (records.where(F.col("record_type") == kind) for kind in ("response", "revisit"))
    # A revisit record holds no payload: its facts are those of the response that it names, with the
    # digest in its header: several pages may have one id.
    named = stored(responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
                   .dropDuplicates(["refers_to", "payload_digest"]), "archive-responses")
    full = (revisits.drop("payload_bytes", "payload_digest").withColumnRenamed("digest", "payload_digest")
            .join(named, ["refers_to", "payload_digest"]))
    return responses.drop("digest").unionByName(full)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_groups(spark.read.parquet(table_path(data_dir, "documents")), k=4, percent=85)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more; compares all pairs if a sample shows missed links."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    found = stored(near_duplicates(vectors, least=0.95), "vector-groups")
    if recall(vectors, found, least=0.95) < LEAST_RECALL:
        found = stored(near_duplicates(vectors, least=0.95, exact=True), "vector-groups")
    return found


def held_out(doc_id: Column | str) -> Column:
    """A fixed quarter of the documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel | None:
    """A classifier trained on the labelled documents that are not held out."""
    labels = (spark.read.parquet(table_path(data_dir, "labels")).where(~held_out("doc_id"))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    return fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    score = toxicity("text", toxicity_model(spark, docs, data_dir))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(spark.read.parquet(table_path(data_dir, "documents")))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that ten sources or more carry."""
    return remove_boilerplate(spark.read.parquet(table_path(data_dir, "documents")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated or left out to bring the sources to their target shares, in random order."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")), MIX)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters keep and remove, per language, in every order in which they can run."""
    return audit(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels")))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors compressed to four bytes each, with their errors."""
    return compress(spark.read.parquet(table_path(data_dir, "embeddings")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document and the shares of all its languages, learned from three quarters of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = languages("text", fit_languages(docs.where(~held_out("doc_id"))))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.shares")
