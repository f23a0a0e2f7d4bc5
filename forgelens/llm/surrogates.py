"""Pseudonymize personal data with keyed surrogates that are unique across the corpus.

Surrogates are derived from the key and the entity alone, so tasks need no shared lookup table.
Spark checks for collisions with other surrogates and with real entities, and regenerates the few
that collide. It also resolves each given name's gender and matches full names introduced in one
document across all others. Only results that need corpus-wide context are joined back to documents.
"""

from __future__ import annotations

from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    inline_outer,
    lit,
    struct,
    substring_index,
    when,
)

from forgelens.llm.documents import document_key, join_findings, unpack_documents
from forgelens.llm.entities import (
    ENTITY_PREFILTER_PATTERN,
    FULL_NAME_PREFILTER_PATTERN,
    strip_gender,
    full_name,
    find_introduced_people,
    find_mentions,
    find_candidate_people,
)
from forgelens.llm.lookalikes import (
    SurrogateGenerator,
    is_known_given_name,
    match_format,
)
from forgelens.llm.names import FEMALE, MALE, UNKNOWN
from forgelens.llm.tasks import make_text_udf
from forgelens.operators.joins import join_lookup
from forgelens.sources.scratch import StagedResult, stage

_ENTITIES_SCHEMA = "array<struct<kind string, value string>>"
_SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"
_CANDIDATES_SCHEMA = "array<struct<person string, kind string, value string>>"

# Entity kind for a full name, which has no surrogate of its own.
_PERSON = "person"


def _find_unlisted_entities(text: str) -> list[tuple[str, str]]:
    entities = {(mention.kind, mention.value) for mention in find_mentions(text)}
    if any(kind == "given_name" for kind, _ in entities):
        people = (
            parts
            for parts in find_introduced_people(text)
            if parts and parts[0].kind == "given_name"
        )
        entities |= {(_PERSON, full_name(person)) for person in people}
    return [entity for entity in entities if not is_known_given_name(*entity)]


def _find_candidate_entities(text: str) -> list[tuple[str, str, str]]:
    """Return the entities found by treating capitalised word pairs as person names."""
    candidates = set()
    for person in find_candidate_people(text):
        entities = [(_PERSON, full_name(person)), *(part[2:] for part in person)]
        candidates |= {
            (entities[0][1], *entity)
            for entity in entities
            if not is_known_given_name(*entity)
        }
    return list(candidates)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract each document's entities, including people introduced only in other documents."""

    def explode_entities(entities: Column) -> DataFrame:
        entities_df = docs.select(document_key(), entities.alias("entities"))
        return entities_df.select("key", inline_outer("entities")).dropna(subset="kind")

    is_person = col("kind") == _PERSON
    entities_col = make_text_udf(
        _find_unlisted_entities, _ENTITIES_SCHEMA, only_if=ENTITY_PREFILTER_PATTERN
    )("text")
    direct_mentions = stage(explode_entities(entities_col), people=count_if(is_person))
    if not direct_mentions.metrics["people"]:
        return direct_mentions.frame
    people = stage(
        direct_mentions.frame.filter(is_person)
        .select(col("value").alias("person"))
        .distinct()
    )
    candidates = stage(
        explode_entities(
            make_text_udf(
                _find_candidate_entities,
                _CANDIDATES_SCHEMA,
                only_if=FULL_NAME_PREFILTER_PATTERN,
            )("text")
        )
    )
    matched_candidates = stage(
        join_lookup(candidates.frame, people, ["person"], "left_semi").drop("person")
    )
    return direct_mentions.frame.unionByName(matched_candidates.frame)


def _settled(mentions_df: DataFrame) -> DataFrame:
    """Return each entity's canonical value as ``settled``, resolving gender by majority vote."""
    counts_df = mentions_df.groupBy("kind", "value").agg(F.count(lit(1)).alias("texts"))
    is_given_name = col("kind") == "given_name"
    name = when(is_given_name, substring_index("value", ":", -1)).otherwise(
        col("value")
    )
    observed_gender = substring_index("value", ":", 1)
    vote = when(observed_gender == FEMALE, col("texts")).when(
        observed_gender == MALE, -col("texts")
    )
    vote_margin = F.sum(vote).over(Window.partitionBy("kind", name))
    gender = (
        when(vote_margin > 0, FEMALE).when(vote_margin < 0, MALE).otherwise(UNKNOWN)
    )
    canonical_value = when(is_given_name, concat_ws(":", gender, name)).otherwise(name)
    return stage(
        counts_df.select("kind", "value", canonical_value.alias("settled"))
    ).frame


def _propose_surrogate(generator: SurrogateGenerator, attempt: int) -> Column:
    @arrow_udf("string")
    def propose(kinds: pa.Array, values: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist())
        return pa.array(
            [generator.propose(*entity, attempt) for entity in entities], pa.string()
        )

    return propose("kind", "value")


def resolve_collisions(
    entities_df: DataFrame, generator: SurrogateGenerator
) -> StagedResult:
    """Return the first collision-free ``attempt`` for each entity whose initial surrogate collides.

    ``entities_df`` holds distinct ``kind`` and ``value`` pairs. A surrogate collides if it is a real
    value, was assigned in an earlier round, or is proposed for a smaller value in the same round.
    """
    reserved_df = entities_df.select("kind", col("value").alias("surrogate"))
    pending_df = entities_df
    retries_df = entities_df.limit(0).withColumn("attempt", lit(0))
    for attempt in count():
        proposed_df = stage(
            pending_df.withColumn("surrogate", _propose_surrogate(generator, attempt))
        ).frame
        assigned_df = (
            proposed_df.groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
            .join(reserved_df, ["kind", "surrogate"], "left_anti")
        )
        collisions = stage(pending_df.join(assigned_df, ["kind", "value"], "left_anti"))
        if not collisions.rows:
            break
        reserved_df = reserved_df.union(proposed_df.select("kind", "surrogate"))
        pending_df = collisions.frame
        retries_df = retries_df.union(
            pending_df.withColumn("attempt", lit(attempt + 1))
        )
    return stage(
        retries_df.groupBy("kind", "value").agg(F.max("attempt").alias("attempt"))
    )


def rewrite(
    text: str, generator: SurrogateGenerator, overrides: list[dict] | None = None
) -> dict | None:
    """Replace mentions and return the new text and surrogate spans, or None if there are none.

    ``overrides`` supply the ``kind``, ``value`` and ``attempt`` resolved at corpus level.
    """
    overrides_by_entity = {
        (entry["kind"], strip_gender(entry["kind"], entry["value"])): entry
        for entry in overrides or ()
    }
    segments = []
    spans = []
    input_offset = 0
    output_offset = 0
    for start, end, kind, value in find_mentions(
        text, {name for kind, name in overrides_by_entity if kind == _PERSON}
    ):
        default_args = {"kind": kind, "value": value}
        surrogate = generator.propose(
            **overrides_by_entity.get((kind, strip_gender(kind, value)), default_args)
        )
        segments += [
            text[input_offset:start],
            match_format(text[start:end], kind, surrogate),
        ]
        output_offset += start - input_offset + len(segments[-1])
        spans.append((kind, output_offset - len(segments[-1]), output_offset))
        input_offset = end
    return (
        {"text": "".join([*segments, text[input_offset:]]), "spans": spans}
        if spans
        else None
    )


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in ``text`` and add a ``surrogates`` column of replacement spans.

    Detects e-mail and IP addresses; phone, card, bank account and social security numbers; and
    names that follow a title or start with a common given name, along with their other mentions in
    that document. Full names detected this way are replaced in every document. Surrogates preserve
    the mention's kind, script, case and separators, and check digits stay valid. A given name keeps
    the majority gender of its titles, or none on a tie. Each entity maps to one unique surrogate
    across the corpus, regardless of formatting. No surrogate equals a real value in the corpus,
    except that common given names are permuted among themselves. ``key`` must stay secret.

    Null texts and texts without personal data are unchanged, and long texts are not truncated.
    Duplicate rows get identical results, ids may be null, an existing ``surrogates`` column is
    overwritten, and empty input produces empty output.
    """
    if not key:
        raise ValueError("key must not be empty")
    generator = SurrogateGenerator(key)
    mentions_df = _extract_mentions(docs)
    canonical_df = _settled(mentions_df)
    entities_df = canonical_df.filter(col("kind") != _PERSON).selectExpr(
        "kind", "settled AS value"
    )
    retries_df = resolve_collisions(
        stage(entities_df.distinct()).frame, generator
    ).frame
    entity_overrides = stage(
        canonical_df.join(
            retries_df.withColumnRenamed("value", "settled"),
            ["kind", "settled"],
            "left",
        )
        .fillna(0, "attempt")
        .filter(f"attempt > 0 OR value != settled OR kind = '{_PERSON}'")
    )
    override_col = struct("kind", col("settled").alias("value"), "attempt")
    overrides_by_doc = join_lookup(
        mentions_df, entity_overrides, ["kind", "value"]
    ).groupBy("key")
    joined_df = join_findings(
        docs, stage(overrides_by_doc.agg(collect_set(override_col).alias("rulings")))
    )
    rewrite_udf = make_text_udf(
        lambda text, overrides: rewrite(text, generator, overrides),
        f"struct<text string, spans {_SPANS_SCHEMA}>",
        only_if=ENTITY_PREFILTER_PATTERN,
    )
    return unpack_documents(
        joined_df.withColumn("new", rewrite_udf("document.text", "rulings")),
        text=coalesce("new.text", "document.text"),
        surrogates=coalesce("new.spans", array().cast(_SPANS_SCHEMA)),
    )
