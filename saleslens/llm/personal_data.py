"""Detect and mask PII and the terms that disclose it. No Python runs on the executors.

Regexes detect the protected entities: email and IP addresses, card and phone numbers. Masking
those is not enough when another term, such as a rare name, identifies the same entity. Following
Sánchez and Batet (2016), a term's disclosure risk is estimated from corpus statistics:

    disclosure = PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

The score is 0 for an unrelated term and 1 for a term that never occurs without the entity. A term
that reaches the threshold is masked in every document, even where the entity is absent. It is
truncated to a prefix if that provably stays below the threshold, and is otherwise redacted.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    forall,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from saleslens.llm.arrays import let
from saleslens.llm.corpus import (
    doc_id,
    filter_most_frequent,
    pack_rows,
    materialize,
    text,
    text_tag,
)
from saleslens.llm.spans import label_span, matches, drop_nested_spans, replace_spans
from saleslens.operators.joins import LookupTable, join_lookup
from saleslens.workspace import pin

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_MAX_COMMON_TERMS = 2**19
_DOCUMENT_KEYS = ["doc_id", "text_tag"]


@dataclass(frozen=True)
class EntityDetector:
    """Detects one entity type as the leftmost, non-overlapping regex matches that pass validation.

    ``hint`` is a cheap prefilter pattern: a text that matches no detector's hint is skipped.
    Matches that ``identity`` normalises to the same value are the same entity.
    """

    kind: str
    pattern: str
    hint: str = ""
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return when(F.length(_extract_digits(value)).between(16, 19), checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not affect the matches. Without them, a long run of
# letters or digits would take quadratic time or overflow the regex engine's stack.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_DIGIT_OR_AT_PATTERN = "[0-9@]"
DETECTORS = (
    EntityDetector("email", _EMAIL_PATTERN, _DIGIT_OR_AT_PATTERN),
    EntityDetector(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _DIGIT_OR_AT_PATTERN, _is_ip_address
    ),
    EntityDetector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _DIGIT_OR_AT_PATTERN,
        _is_card_number,
        _extract_digits,
    ),
    EntityDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _DIGIT_OR_AT_PATTERN,
        _is_phone_number,
        _extract_digits,
    ),
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Configures which entities are protected and when a term is considered to disclose one.

    A term and an entity co-occur in every document that contains both, at any distance. Pairs
    found in fewer than ``min_documents`` documents are ignored, and a term that appears only as
    part of the entity itself does not count towards that minimum support.

    Duplicate documents inflate the scores of ordinary words. With ``copies_count_once``, documents
    with the same terms count as one, both towards ``min_documents`` and when weighed against
    documents that have the term without the entity. The words within ``context_bytes`` of an entity
    form its signature. Duplicate signatures are weighted as one document even in different texts,
    but each counts towards ``min_documents``, so that a name found nowhere else is still masked.
    """

    detectors: tuple[EntityDetector, ...] = DETECTORS
    max_disclosure: float = 0.95
    min_documents: int = 2
    context_bytes: int = 100
    stem_letters: int = 3
    copies_count_once: bool = False


class Sanitiser:
    """Learns the revealing terms from a full corpus, then masks PII in any set of documents.

    ``revealing_terms`` holds each ``term``, its maximum ``disclosure`` and its ``replacement``.
    Terms are runs of letters and digits, compared in lowercase. Every row counts as a document,
    including duplicates. An entity present in every document has no information content to
    disclose, and an empty corpus yields no revealing terms.
    """

    def __init__(
        self, corpus: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
    ):
        self.policy = policy
        texts = corpus.select(_valid_text())
        terms = texts.select(explode(_distinct_terms(col("text"))).alias("term"))
        doc_frequencies = terms.groupBy("term").agg(count("*").alias("term_docs"))
        self._vocabulary = materialize(doc_frequencies, "vocabulary")
        n_documents = texts.count()
        self.revealing_terms = pin(
            self._judge(self._evidence(texts, n_documents), n_documents)
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the detected ``spans`` and the masked ``text`` for each input row.

        A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
        ``replacement``. Spans are ordered by detector and start, with those of kind ``term`` last.
        Entities of different kinds may overlap; terms inside an entity are omitted. Null text is
        treated as empty. Null ids and duplicate rows are preserved.
        """
        annotated = self._with_spans(docs.select(doc_id(), text_tag(), _valid_text()))
        spans = transform(
            "spans", lambda s: s.dropFields("value", "first_byte", "end_byte")
        )
        return annotated.select(
            "doc_id", spans.alias("spans"), col("masked").alias("text")
        )

    def mask(self, docs: DataFrame, length_column: str | None = None) -> DataFrame:
        """Mask the detected spans in ``text``, preserving all rows and columns.

        Where spans overlap, the first takes precedence. Rows without spans, including those with
        null text, are unchanged. In masked rows, ``length_column`` is set to the new character count.
        """
        annotated = self._with_spans(
            pack_rows(docs, doc_id(), text_tag(), _valid_text())
        )
        masked_row = col("row").withField("text", col("masked"))
        if length_column:
            masked_row = masked_row.withField(length_column, F.length("masked"))
        row = when(size("spans") > 0, masked_row).otherwise(col("row"))
        return annotated.select(row.alias("row")).select("row.*")

    def _evidence(self, texts: DataFrame, n_documents: int) -> DataFrame:
        """Compute the co-occurrence count, ``weight`` and ``entity_docs`` per entity-term pair."""

        def count_distinct_if(column: str, condition: Column) -> Column:
            return count_distinct(when(condition, col(column)))

        pii_docs = self._holders(texts)
        pairs = self._pairs(pii_docs, n_documents)
        weight = cooccurrences = count("*")
        support = count_if("apart")
        if self.policy.copies_count_once:
            signatures = (
                pii_docs.select("document", inline("mentions"))
                .withColumn("passage", xxhash64("signature"))
                .select(
                    "document", "entity", "passage", explode("signature").alias("term")
                )
            )
            pairs = pairs.join(
                signatures.hint("merge"), ["document", "entity", "term"], "left"
            )
            cooccurrences = count_distinct("document")
            weight = least(
                cooccurrences, count_distinct(coalesce("passage", "content"))
            )
            signature_support = count_distinct_if("document", isnotnull("passage"))
            support = greatest(
                count_distinct_if("content", col("apart")), signature_support
            )
        counts = pairs.groupBy("entity", "entity_docs", "term").agg(
            cooccurrences.alias("together"),
            weight.alias("weight"),
            support.alias("seen"),
        )
        return pin(counts.filter(col("seen") >= self.policy.min_documents).drop("seen"))

    def _holders(self, texts: DataFrame) -> DataFrame:
        """Return the documents that contain entities, with their ``mentions`` and all their terms.

        A term is ``free`` if it occurs at least once outside all entity spans. ``content`` is a
        hash of the terms, used to identify duplicate documents.
        """
        context_bytes = self.policy.context_bytes
        padding = lit(" " * (context_bytes + 1))

        def build_mention(span: Column, padded: Column) -> Column:
            def slice_text(start: Column, length: Column | int) -> Column:
                return substring(padded, start, length).cast("string")

            before = slice_text(span.first_byte + 1, context_bytes + 1)
            entity_text = slice_text(
                span.first_byte + context_bytes + 2, span.end_byte - span.first_byte
            )
            after = slice_text(span.end_byte + context_bytes + 2, context_bytes + 1)
            whole_words = regexp_replace(
                concat_ws(" ", before, after), r"^\S+|\S+\z", ""
            )
            return struct(
                concat_ws(":", span.kind, span.value).alias("entity"),
                _distinct_terms(entity_text).alias("parts"),
                _distinct_terms(whole_words).alias("signature"),
            )

        def build_record(spans: Column, terms: Column) -> Column:
            padded = concat(padding, "text", padding).cast("binary")
            mentions = let(
                padded, lambda raw: transform(spans, lambda s: build_mention(s, raw))
            )
            blank_spans = transform(
                spans, lambda s: s.withField("replacement", lit(" "))
            )
            non_entity_terms = _distinct_terms(replace_spans(col("text"), blank_spans))
            return struct(
                xxhash64(terms).alias("content"),
                mentions.alias("mentions"),
                let(
                    non_entity_terms,
                    lambda free_terms: _flag_free_terms(terms, free_terms),
                ).alias("terms"),
            )

        def emit_if_matched(spans: Column) -> Column:
            row = let(
                _distinct_terms(col("text")), lambda terms: build_record(spans, terms)
            )
            return when(size(spans) > 0, array(row))

        texts_with_ids = texts.withColumn("document", monotonically_increasing_id())
        pii_docs = texts_with_ids.select(
            "document", inline(let(self._entities(), emit_if_matched))
        )
        return materialize(pii_docs, "entity-documents")

    def _pairs(self, pii_docs: DataFrame, n_documents: int) -> DataFrame:
        """Return a row per document, entity and term, pruning pairs that cannot reach the threshold.

        Reaching it requires p(entity | term) >= p(entity) ^ (1 - threshold), and p(entity | term)
        is at most entity_docs / term_docs. This bounds the term's document frequency: a more
        frequent term cannot disclose the entity, and neither can its stem.
        ``apart`` is true unless the term occurs in the document only as part of the entity.
        """
        min_docs = self.policy.min_documents
        mentions = pii_docs.select("document", inline("mentions"))
        parts = flatten(collect_set("parts")).alias("parts")
        doc_entities = mentions.groupBy("document", "entity").agg(parts)
        entities = doc_entities.groupBy("entity").agg(count("*").alias("entity_docs"))
        doc_entities = join_lookup(
            doc_entities,
            entities.filter(col("entity_docs") >= min_docs),
            ["entity"],
            "inner",
        )

        prior = col("entity_docs") / max(n_documents, 1)
        max_term_docs = ceil(
            col("entity_docs") * F.pow(prior, self.policy.max_disclosure - 1)
        )
        limits = doc_entities.groupBy("document").agg(
            F.max(max_term_docs).alias("most")
        )
        terms = join_lookup(pii_docs.drop("mentions"), limits, ["document"], "inner")
        terms = terms.select("document", "content", "most", inline("terms"))
        term_lookup = LookupTable(
            self._vocabulary.filter(col("term_docs") >= min_docs), ["term"]
        )
        rare_terms = term_lookup.join(terms, "inner").filter(
            col("term_docs") <= col("most")
        )
        pairs = rare_terms.join(doc_entities.hint("merge"), "document").filter(
            col("term_docs") <= max_term_docs
        )
        return pairs.withColumn(
            "apart", col("free") | ~array_contains("parts", col("term"))
        )

    def _judge(self, pair_stats: DataFrame, n_documents: int) -> DataFrame:
        """Return the terms that reach the disclosure threshold, with their replacements."""

        def max_disclosure(
            weight_col: str, cooccurrence_col: str, total_col: str
        ) -> Column:
            prior = col("entity_docs") / max(n_documents, 1)
            n_without_entity = greatest(col(total_col) - col(cooccurrence_col), lit(0))
            posterior = col(weight_col) / (col(weight_col) + n_without_entity)
            return F.max(1 - try_divide(log(posterior), log(prior)))

        # A stem occurs in at least as many documents as its most frequent term, and with the entity
        # in at most entity_docs. This bounds its disclosure without a second pass over the corpus.
        stem = substring("term", 1, self.policy.stem_letters)
        vocabulary = self._vocabulary.withColumn("stem", stem)
        stems = vocabulary.groupBy("stem").agg(F.max("term_docs").alias("stem_docs"))
        candidates = join_lookup(
            vocabulary, pair_stats.select("term").distinct(), ["term"], "semi"
        )
        pairs = join_lookup(
            pair_stats, join_lookup(candidates, stems, ["stem"]), ["term"], "inner"
        )

        threshold = self.policy.max_disclosure
        stem_is_safe = (
            max_disclosure("entity_docs", "entity_docs", "stem_docs") < threshold
        )
        can_truncate = F.length("term") > self.policy.stem_letters
        truncated = when(stem_is_safe & can_truncate, concat(stem, lit("…")))
        scored_terms = pairs.groupBy("term").agg(
            max_disclosure("weight", "together", "term_docs").alias("disclosure"),
            truncated.otherwise(REDACTION_PLACEHOLDER).alias("replacement"),
        )
        return scored_terms.filter(col("disclosure") >= threshold)

    def _entities(self) -> Column:
        """Return all entity spans in the text, each with its normalised identity as ``value``."""

        def detect_spans(detector: EntityDetector) -> Column:
            def to_entity_span(match: Column) -> Column:
                match = match.withField("value", detector.identity(match.value))
                return label_span(
                    match, detector.kind, lit(f"[{detector.kind.upper()}]")
                )

            candidates = matches(col("text"), detector.pattern)
            return transform(
                F.filter(candidates, lambda m: detector.is_valid(m.value)),
                to_entity_span,
            )

        prefilter_pattern = "|".join(
            sorted({detector.hint for detector in self.policy.detectors})
        )
        spans = concat(*map(detect_spans, self.policy.detectors))
        return when(col("text").rlike(prefilter_pattern), spans).otherwise(array())

    def _with_spans(self, docs: DataFrame) -> DataFrame:
        """Add columns for the detected ``spans`` and the ``masked`` text."""

        def build_term_spans(terms: Column) -> Column:
            return transform(
                "hits", lambda h: label_span(terms[h.place], TERM_KIND, h.replacement)
            )

        def append_term_spans(entities: Column) -> Column:
            all_spans = concat(
                entities, let(matches(col("text"), _TERM_PATTERN), build_term_spans)
            )
            term_spans = F.filter(
                drop_nested_spans(all_spans), lambda span: span.kind == TERM_KIND
            )
            return when(col("hits").isNull(), entities).otherwise(
                concat(entities, term_spans)
            )

        annotated = join_lookup(docs, self._hits(docs), _DOCUMENT_KEYS)
        annotated = annotated.withColumn(
            "spans", let(self._entities(), append_term_spans)
        )
        return annotated.withColumn("masked", replace_spans(col("text"), col("spans")))

    def _hits(self, docs: DataFrame) -> DataFrame:
        """Collect the token positions and replacements of revealing terms per matching document."""
        revealing_lookup = LookupTable(
            self.revealing_terms.drop("disclosure"), ["term"]
        )
        terms = posexplode(regexp_extract_all("text", lit(_TERM_PATTERN), 0))
        occurrences = docs.select(*_DOCUMENT_KEYS, terms.alias("place", "term"))
        occurrences = occurrences.withColumn("term", lower("term"))
        if not revealing_lookup.small:
            # A few safe terms account for most occurrences, so filter them out before the shuffle.
            safe_terms = self._vocabulary.join(revealing_lookup.rows, "term", "anti")
            common_terms = filter_most_frequent(
                safe_terms, "term_docs", _MAX_COMMON_TERMS
            ).select("term")
            occurrences = join_lookup(occurrences, common_terms, ["term"], "anti")
        hits = collect_set(struct("place", "replacement")).alias("hits")
        return (
            revealing_lookup.join(occurrences, "inner")
            .groupBy(*_DOCUMENT_KEYS)
            .agg(hits)
        )


def _valid_text() -> Column:
    return make_valid_utf8(text()).alias("text")


def _distinct_terms(value: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(value), lit(_TERM_PATTERN), 0))


def _flag_free_terms(terms: Column, free_terms: Column) -> Column:
    """Pair each ``term`` with a ``free`` flag indicating whether it is in ``free_terms``."""

    def with_flag(subset: Column, is_free: bool) -> Column:
        return transform(
            subset, lambda t: struct(t.alias("term"), lit(is_free).alias("free"))
        )

    return concat(
        with_flag(array_intersect(terms, free_terms), True),
        with_flag(array_except(terms, free_terms), False),
    )
