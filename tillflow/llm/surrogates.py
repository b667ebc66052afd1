"""Pseudonymise personal data (PII) with realistic, keyed surrogates, using only Spark SQL."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm import entities
from tillflow.llm import surrogate_values as values
from tillflow.llm.frames import select_id_and_text, row_count
from tillflow.operators.joins import skew_lookup_join
from tillflow.storage.scratch import Workspace, materialize

MAX_ATTEMPTS = 100

_MENTION_PATTERN = f"{entities.WORD_START}(?:{entities.ANY_IDENTIFIER_PATTERN}|{entities.PERSON_PATTERN}){entities.WORD_END}"


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise each row, returning ``doc_id``, ``text``, ``n_entities`` and ``entities``.

    Email and IPv4 addresses, phone, card, account and national id numbers, access keys, secrets
    and names are replaced by values of the same kind, format and script; names also keep their
    gender. Each entity records its ``kind``, its ``start`` and ``end`` in the new text and its
    ``surrogate``, never the original value. A name is detected when it follows a title or a known
    given name, and is then replaced throughout that document.

    Across the corpus, all variants of an entity share one surrogate, unique to that entity. Given
    names are permuted; no other surrogate collides with a real entity in the corpus. Surrogates are
    deterministic for a given ``key``. The key appears in the query plan, so protect Spark's logs.

    Null text stays null. Rows with a null or duplicate id are processed normally. Other columns
    are ignored.
    """
    if not key:
        raise ValueError("surrogates need a key")
    document_key = "struct(doc_id, xxhash64(text) AS hash) AS document"
    texts = select_id_and_text(docs).selectExpr(document_key, "text")
    # Few texts contain PII. Scan the rest a second time to avoid shuffling them.
    has_pii = F.coalesce(F.col("text").rlike(_MENTION_PATTERN), F.lit(False))
    pii_texts = materialize(texts.filter(has_pii))
    with Workspace(docs.sparkSession) as workspace:
        mentions = workspace.store(find_mentions(pii_texts))
        distinct_entities = workspace.store(
            mentions.groupBy("kind", "core").agg(row_count())
        )
        mapping = workspace.store(assign_surrogates(workspace, distinct_entities, key))
        edits = materialize(
            _build_edits(skew_lookup_join(mentions, mapping, ["kind", "core"]))
        )
    texts_with_edits = pii_texts.join(edits, "document", "left")
    return _apply_edits(
        texts_with_edits.unionByName(texts.filter(~has_pii), allowMissingColumns=True)
    )


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per ``mention`` in a ``document``, with its ``kind``, ``core`` and offsets.

    Offsets are zero-based: ``start`` is in code points and ``first_byte`` is in bytes.
    """
    word_start = entities.WORD_START
    word_end = entities.WORD_END
    person_matches = F.regexp_extract_all(
        "text", F.lit(f"{word_start}{entities.PERSON_PATTERN}{word_end}"), 0
    )
    name_parts = F.regexp_extract_all(
        F.concat_ws(" ", person_matches), F.lit(entities.CAPITALISED), 0
    )
    names = F.array_except(name_parts, F.lit(entities.TITLES))
    alternatives = F.concat_ws("|", F.lit(entities.ANY_IDENTIFIER_PATTERN), names)
    pattern = F.concat(F.lit(f"{word_start}(?:"), alternatives, F.lit(f"){word_end}"))
    running_window = "OVER (PARTITION BY document ORDER BY number)"
    return (
        texts.select("*", pattern.alias("pattern"))
        .selectExpr(
            "document",
            "regexp_extract_all(text, pattern, 0) AS mention",
            "transform(split(text, pattern), gap -> array(length(gap), octet_length(gap))) AS gap",
        )
        .selectExpr(
            "document", "posexplode(arrays_zip(mention, gap)) AS (number, found)"
        )
        .selectExpr("document", "number", "found.*")
        .filter("mention IS NOT NULL")
        .repartition("document")
        .distinct()
        .selectExpr(
            "document",
            "mention",
            f"sum(gap[0] + length(mention)) {running_window} - length(mention) AS start",
            f"sum(gap[1] + octet_length(mention)) {running_window} - octet_length(mention) AS first_byte",
        )
        .withColumn("kind", values.classify_mention("mention"))
        .withColumn("core", values.normalise_mention("kind", "mention"))
    )


def assign_surrogates(
    workspace: Workspace, distinct_entities: DataFrame, key: bytes
) -> DataFrame:
    """Assign a unique ``surrogate`` to each entity, identified by ``kind`` and ``core``.

    Each attempt generates a candidate for every unassigned entity. A candidate is rejected if it
    collides with a real entity or an assigned surrogate. If several entities get the same
    candidate, it goes to the one with the smallest core.
    """
    given_names = distinct_entities.filter("kind = 'given_name'")
    assigned = [
        given_names.withColumn("surrogate", values.pseudonymise_given_name(key, "core"))
    ]
    pending = distinct_entities.filter("kind != 'given_name'")
    reserved = pending.selectExpr("kind", "core AS surrogate")
    for attempt in range(MAX_ATTEMPTS):
        digest = values.hmac_sha256(
            key, F.expr(f"concat_ws(':', '{attempt}', kind, core)")
        )
        candidate = values.generate_candidate("kind", "core", "digest", attempt).alias(
            "surrogate"
        )
        is_min_core = "core = min(core) OVER (PARTITION BY kind, surrogate)"
        candidates = workspace.store(
            pending.withColumn("digest", digest)
            .select(*distinct_entities.columns, candidate)
            .join(
                reserved.withColumn("taken", F.lit(True)), ["kind", "surrogate"], "left"
            )
            .selectExpr(
                *distinct_entities.columns,
                "surrogate",
                f"taken IS NULL AND {is_min_core} AS won",
            )
        )
        assigned.append(candidates.filter("won").drop("won"))
        pending = candidates.filter("NOT won").select(distinct_entities.columns)
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned)
        reserved = reserved.union(assigned[-1].select("kind", "surrogate"))
    raise RuntimeError(
        f"some entities have no distinct surrogate after {MAX_ATTEMPTS} attempts"
    )


def _build_edits(mentions: DataFrame) -> DataFrame:
    """Collect sorted ``edits`` per document, each with a byte range and its replacement entity."""
    length_delta = "length(surrogate) - length(mention)"
    new_start = f"start + sum({length_delta}) OVER (PARTITION BY document ORDER BY start) - ({length_delta})"
    entity = "struct(kind, moved AS start, moved + length(surrogate) AS end, surrogate)"
    edit = f"struct(first_byte, first_byte + octet_length(mention) AS end_byte, {entity} AS entity)"
    formatted_surrogate = values.format_surrogate(
        "kind", "mention", "core", "surrogate"
    )
    return (
        mentions.withColumn("surrogate", formatted_surrogate)
        .selectExpr("*", f"{new_start} AS moved")
        .groupBy("document")
        .agg(F.expr(f"sort_array(collect_list({edit})) AS edits"))
    )


def _apply_edits(texts_with_edits: DataFrame) -> DataFrame:
    """Apply edits by byte offset, because each code point lookup would rescan the string."""
    prev_end = "nvl(get(edits, i - 1).end_byte, 0)"
    preceding_text = (
        f"string(substring(it, int({prev_end}) + 1, int(edit.first_byte - {prev_end})))"
    )
    segments = (
        f"transform(edits, (edit, i) -> {preceding_text} || edit.entity.surrogate)"
    )
    tail = "string(substring(it, int(element_at(edits, -1).end_byte) + 1))"
    edited_text = values.bind_once_sql(
        "binary(text)", f"concat_ws('', {segments}, {tail})"
    )
    return texts_with_edits.selectExpr(
        "document.doc_id",
        f"IF(edits IS NULL, text, {edited_text}) AS text",
        "bigint(nvl(array_size(edits), 0)) AS n_entities",
        "nvl(edits.entity, array()) AS entities",
    )
