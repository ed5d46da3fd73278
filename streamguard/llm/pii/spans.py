"""Detect and redact PII using only native column expressions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline,
    isnotnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from streamguard.cluster import checkpoint
from streamguard.llm.corpus import select_texts
from streamguard.llm.pii import labelers
from streamguard.llm.pii.kinds import KINDS, PiiKind
from streamguard.llm.pii.model import SpanModel

_CONTEXT_CHARS = 40


def find_pii_spans(
    docs: DataFrame, prior: float = 0.3, threshold: float = 0.5
) -> DataFrame:
    """Return PII spans with `doc_id`, `kind`, `start`, `end`, `base` and the classifier's `score`.

    Offsets are zero-based and in code points, and `end` is exclusive. Each kind's candidates are its leftmost
    non-overlapping matches. The `base` spans are the emails, IP addresses, cards and international phone numbers
    that pass validation. Candidates of other kinds are included if they score at least `threshold` and overlap no
    base span. The classifier is trained on all candidates in `docs`; `prior` is the PII probability of a candidate
    on which every labeler abstains.

    Null and empty texts have no spans. Rows are deduplicated by id.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")
    votes = labelers.build_labeler_votes()
    features = labelers.build_features()
    validated_df = _candidates(select_texts(docs)).withColumn(
        "valid", labelers.passes_validation()
    )
    candidates_df = checkpoint(
        validated_df.withColumns(votes | features).drop("value", "before", "after")
    )
    model = SpanModel.fit(
        candidates_df, [kind.name for kind in KINDS], list(votes), list(features), prior
    )

    is_base = col("kind").isin([kind.name for kind in KINDS if kind.base])
    is_accepted = when(is_base, coalesce("valid", lit(True))).otherwise(
        col("score") >= threshold
    )
    return (
        candidates_df.withColumns({"base": is_base, "score": model.score()})
        .filter(is_accepted)
        .withColumn("covered", _overlaps_base_span())
        .filter(col("base") | ~col("covered"))
        .select("doc_id", "kind", "start", "end", "base", "score")
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, with each span replaced by a placeholder for its kind, such as `[EMAIL]`.

    A span nested within another gets no placeholder of its own. Null text becomes an empty string.
    """
    window = Window.partitionBy("doc_id").orderBy("start", desc("end"), "kind")
    previous_end = coalesce(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    edits_df = (
        spans.withColumn("resume", previous_end)
        .filter(col("end") > col("resume"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("resume", "start", "kind"))).alias("cuts"),
            F.max("end").alias("end"),
        )
    )

    def redact_segment(edit: Column) -> Column:
        prefix = substring("text", edit["resume"] + 1, edit["start"] - edit["resume"])
        return concat(prefix, lit("["), upper(edit["kind"]), lit("]"))

    redacted = concat(
        array_join(transform("cuts", redact_segment), ""),
        substr("text", col("end") + 1),
    )
    return (
        select_texts(docs)
        .join(edits_df, "doc_id", "left")
        .select("doc_id", coalesce(redacted, "text").alias("text"))
    )


def _candidates(texts: DataFrame) -> DataFrame:
    """Return every match with its offsets and context. `start` is the total length of preceding gaps and matches."""
    extracted_df = texts.select(
        "doc_id", "text", *(_extract_matches(kind).alias(kind.name) for kind in KINDS)
    )
    by_kind_df = extracted_df.select(
        "doc_id", inline(array(*map(_extract_matches_with_gaps, KINDS)))
    ).filter(isnotnull("kind"))
    num_matches = size("matches")
    with_context = arrays_zip(
        "matches",
        F.slice("gaps", 1, num_matches).alias("before"),
        F.slice("gaps", 2, num_matches).alias("after"),
    )
    matches_df = by_kind_df.select(
        "doc_id", "kind", posexplode(with_context).alias("number", "match")
    ).select(
        "doc_id",
        "kind",
        "number",
        col("match.matches").alias("value"),
        length("match.before").alias("gap"),
        right("match.before", lit(_CONTEXT_CHARS)).alias("before"),
        left("match.after", lit(1)).alias("after"),
    )
    end = F.sum(col("gap") + length("value")).over(
        Window.partitionBy("doc_id", "kind").orderBy("number")
    )
    return (
        matches_df.withColumn("end", end)
        .withColumn("start", col("end") - length("value"))
        .drop("number", "gap")
    )


def _extract_matches(kind: PiiKind) -> Column:
    matches = regexp_extract_all("text", lit(kind.pattern), 0)
    return when(col("text").rlike(kind.needs), matches) if kind.needs else matches


def _extract_matches_with_gaps(kind: PiiKind) -> Column:
    matches = col(kind.name)
    gaps = split("text", kind.pattern)
    match_struct = struct(
        lit(kind.name).alias("kind"), matches.alias("matches"), gaps.alias("gaps")
    )
    return when(size(matches) > 0, match_struct)


def _overlaps_base_span() -> Column:
    doc_window = Window.partitionBy("doc_id")
    previous_base_end = F.max(when(col("base"), col("end"))).over(
        doc_window.orderBy("start")
    )
    next_base_start = F.min(when(col("base"), col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    return coalesce(
        (previous_base_end > col("start")) | (next_base_start < col("end")), lit(False)
    )
