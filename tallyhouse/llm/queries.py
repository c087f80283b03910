"""Queries that run each operator with production settings, called as ``(spark, data_dir)``."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    size,
    substring_index,
    when,
)

from tallyhouse.llm import (
    collocations,
    decontamination,
    embeddings,
    filter_audit,
    language,
    perplexity,
    pieces,
    pitman_yor,
    settings,
    sharding,
    simhash,
    token_counts,
    toxicity,
    url_seeds,
    urls,
    warc,
)
from tallyhouse.llm.settings import read_table
from tallyhouse.workspace import temporary_folder

_FETCHED_AT = datetime(2024, 7, 15, tzinfo=timezone.utc)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for a deterministic holdout fold. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ``contaminated`` documents, with the matching benchmark items and their locations."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(docs.select("doc_id", "text"), items).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        col("leaks.item_id").alias("item_ids"),
        "leaks",
        "questions_only",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of them to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = language.train_identifier(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "familiarity")


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, and report the size and checksum of its text."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, shards).select(
        *docs.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Compute each document's probability and perplexity, holding out a fifth from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 5)
    model = pitman_yor.train_language_model(docs.filter(~held_out), order)
    return perplexity.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.priors.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and return the records read back."""
    pages = read_table(spark, data_dir, "pages")
    temp_dir = temporary_folder(spark)
    archives = warc.write_archives(pages, f"{temp_dir}/whole", _FETCHED_AT)
    seekable_archives = warc.normalise_archives(archives, f"{temp_dir}/seekable")
    if error_row := seekable_archives.filter("error IS NOT NULL").first():
        raise OSError(f"{error_row.source}: {error_row.error}")
    records = warc.read_records(warc.read_index(seekable_archives))

    # A revisit record has no payload, only the size and digest of the payload it refers to.
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_size = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return records.select(
        headers[warc.PAGE_FIELD.lower()].cast("long").alias("page_id"),
        when(is_revisit, declared_size)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(col("payload_digest"))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers[warc.REFERS_TO_PAGE_FIELD.lower()].cast("long").alias("refers_to"),
        headers["warc-target-uri"].alias("target_uri"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors per label by cosine similarity, marking one per group kept."""
    vectors = read_table(spark, data_dir, "embeddings")
    groups = embeddings.near_duplicate_vectors(vectors, threshold=0.98, within="label")
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Tokenize each document and check that decoding the token ids restores its text."""
    tokenizer = settings.load_tokenizer(model_file)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.decode(pieces.encode(docs, tokenizer), tokenizer).select(
        "doc_id",
        "ids",
        coalesce(array_size("ids"), lit(0)).alias("n_tokens"),
        "n_byte_ids",
        "log_score",
        col("decoded").eqNullSafe(col("text")).alias("round_trip"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``toxic`` flag and its probability for each category."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    classifier = settings.train_toxicity_classifier(
        docs, read_table(spark, data_dir, "labels")
    )
    is_toxic = (col("p_toxic") > settings.MAX_TOXICITY).alias("toxic")
    return toxicity.classify(docs, classifier).select(
        "doc_id", is_toxic, "p_toxic", "p_low_quality"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: str | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to a trained model.

    The model trains on the Parquet table ``labelled`` (``url``, ``blocked``), or on the seed URLs.
    """
    examples = (
        spark.read.parquet(labelled)
        if labelled
        else url_seeds.generate_seed_urls(spark)
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.classify_urls(
        pages, urls.train_url_model(examples), settings.URL_RULES
    ).drop("url")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what five filters remove at each step of every filter ordering.

    The filters drop texts that are short (A), repetitive (B), uppercase-heavy (C), contain markup
    (D) or are exact duplicates (E).
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    text, source = (coalesce(name, lit("")) for name in ("text", "source"))
    failures = filter_audit.heuristic_filter_failures(text)
    label_flags = labels.selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    mask_counts = filter_audit.count_by_failure_mask(
        docs, list(failures.values()), label_flags, text, source
    )
    return filter_audit.audit_filter_orders(mask_counts, [*failures, "E"])


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS more(letter)
    WHERE NOT contains(filter_order, letter)
),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT doc_id, part, concat(
               if(len(words) < 50, 'A', ''),
               if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts
),
cells AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (quality = 1) AS good,
           count(*) FILTER (toxic = 1) AS bad
    FROM judged LEFT JOIN labels USING (doc_id) GROUP BY ALL
),
steps AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM cells, orders, range(1, 6) AS numbered(step) WHERE length(filter_order) = 5
),
counted AS (
    SELECT part, filter_order, step::INT AS step, letter,
           sum(if(fails OR gone, 0, n))::BIGINT AS kept,
           sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed,
           sum(if(fails AND gone, n, 0))::BIGINT AS redundant,
           sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(fails AND NOT gone, good, 0))::BIGINT AS good_lost,
           sum(if(fails AND NOT gone, bad, 0))::BIGINT AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""


def document_token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counter = token_counts.load_counter(settings.tokenizer_path(model_file))
    docs = read_table(spark, data_dir, "documents")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    over_limit = (col("n_tokens") > settings.CONTEXT_TOKENS).alias("over_limit")
    counts = token_counts.count_tokens(docs.select("doc_id", n_bytes, "text"), counter)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring bigram and trigram collocations for each language.

    ``a`` is the phrase count and ``n`` is the language's total word count. ``l`` and ``r`` are the
    counts of the left and right parts of the phrase's lowest-scoring split.
    """
    docs = read_table(spark, data_dir, "documents")
    lang = coalesce("lang", lit("und"))
    frequent_phrases = collocations.find_frequent_phrases(
        docs, lang, settings.MIN_PHRASE_COUNT
    )
    return collocations.top_collocations(
        frequent_phrases, settings.COLLOCATIONS_PER_LANGUAGE
    ).selectExpr(
        "scope AS lang",
        "rank",
        "phrase",
        "count AS a",
        "left AS l",
        "right AS r",
        "words AS n",
        "score",
    )


PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
),
places AS (
    SELECT lang, unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM pieces
),
frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM (SELECT lang, unnest([one, one || ' ' || two, one || ' ' || two || ' ' || three]) AS phrase
          FROM places)
    WHERE phrase IS NOT NULL GROUP BY lang, phrase HAVING a >= 10
),
cuts AS (
    SELECT *, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS rest
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent)
),
weakest AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, heads.a AS l, rests.a AS r,
           (1000000 * cuts.a::HUGEINT * cuts.a // (heads.a::HUGEINT * rests.a))::BIGINT AS score
    FROM cuts JOIN frequent AS heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN frequent AS rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
),
longer AS (
    SELECT lang, phrase, max(a) AS most
    FROM (SELECT lang, unnest([head, rest]) AS phrase, a FROM cuts) GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest LEFT JOIN longer USING (lang, phrase)
JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
WHERE most IS NULL OR 100 * most < 50 * a QUALIFY rank <= 2000
"""
