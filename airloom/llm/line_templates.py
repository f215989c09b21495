"""Remove lines whose template recurs across documents, using DataFrame operations.

Templates are mined with a fixed-depth parse tree, as in Drain (He et al., ICWS 2017). Each line is
routed to a leaf by its token count and then by its leading tokens. Within a leaf, lines are grouped
by their most frequent fields, where a field is a (position, token) pair. A template position is a
wildcard unless most of the group has the same token there. Drain decides this incrementally as
lines arrive; using ranks and ratios makes the templates independent of input order and corpus size.

Documents are counted only after lines have also been matched against other groups' templates, so
variants of a line that differ at different positions count toward the same template.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    greatest,
    lit,
    max_by,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from airloom.llm.staging import stage_to_parquet
from airloom.llm.words import split_lines, single_spaced

WILDCARD = "<*>"

# Tokens containing a digit, email addresses and URLs are masked at any position.
_VARIABLE_TOKEN = r"[0-9@]|://"

_VARIANT_KEY = ["leaf", "key"]
_TEMPLATE_KEY = ["leaf", "template_key"]


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree settings and template matching thresholds.

    A tree path consists of the token count and the first `leading_tokens` tokens. A template recurs
    if at least `min_documents` documents contain a matching line. A line matches if the constant
    tokens it shares with the template cover at least `min_similarity` of the line and outnumber
    its leading tokens; otherwise the line must recur verbatim.

    If set, `min_long_documents` replaces `min_documents` for lines of at least `long_tokens` tokens.
    A low value also strips shared paragraphs from near-duplicate documents, so deduplicate first.
    """

    leading_tokens: int = 2
    min_documents: int = 10
    min_similarity: float = 0.5
    long_tokens: int = 20
    min_long_documents: int | None = None

    def leaf(self, line: Column) -> Column:
        """Return the parse tree leaf key for a single-spaced line."""
        prefix_tokens = split(substring_index(line, " ", self.leading_tokens), " ")
        return xxhash64(_count_tokens(line), _mask_variable_tokens(prefix_tokens))

    def min_shared(self, line: Column) -> Column:
        """Return how many constant tokens a single-spaced line must share with a template."""
        min_overlap = ceil(self.min_similarity * _count_tokens(line)).cast("int")
        return greatest(min_overlap, lit(self.leading_tokens + 1))

    def recurrence(self, line: Column) -> Column:
        """Return the minimum document count for a single-spaced line's template to recur."""
        if self.min_long_documents is None:
            return lit(self.min_documents)
        is_long = _count_tokens(line) >= self.long_tokens
        return when(is_long, self.min_long_documents).otherwise(self.min_documents)


def find_template_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return `doc_id`, zero-based `line_number` and `template` for lines with a recurring template.

    Each row also has the template's `n_documents` and `first_id`. Lines are split on line feeds and
    tokens on ASCII whitespace. Blank lines, null texts and rows with a null id are ignored.
    Duplicate rows count as one document. A line that matches several templates counts toward each
    and is assigned to the most frequent; `first_id` is the smallest `doc_id` among assigned lines.
    """
    normalized_lines = posexplode(transform(split_lines(col("text")), single_spaced))
    lines = docs.dropna(subset="doc_id").select(
        "doc_id", normalized_lines.alias("line_number", "line")
    )
    parsed = lines.filter(col("line") != "").withColumn(
        "leaf", config.leaf(col("line"))
    )
    # Prune early: most leaves have too few lines to contain a recurring template.
    frequent_leaves = _find_frequent_leaves(
        parsed, F.count("*"), config.recurrence(col("line"))
    )
    filtered_lines = parsed.join(
        _disable_broadcast(stage_to_parquet(frequent_leaves)), "leaf", "semi"
    )
    masked = filtered_lines.withColumn(
        "masked", _mask_variable_tokens(split("line", " "))
    )
    has_enough_constants = _count_constants(
        col("masked")
    ) >= config.min_similarity * size("masked")
    variant = when(has_enough_constants, array_join("masked", " ")).otherwise(
        col("line")
    )
    candidates = stage_to_parquet(
        masked.select("doc_id", "line_number", "leaf", variant.alias("wording"))
    )

    variant_key = xxhash64("wording").alias("key")
    variants = candidates.groupBy("leaf", "wording").agg(
        count_distinct("doc_id").alias("n")
    )
    occurrences = stage_to_parquet(
        candidates.select("doc_id", "line_number", "leaf", variant_key).distinct()
    )
    templates, matches = _find_recurring_templates(
        stage_to_parquet(variants.select("*", variant_key)), occurrences, config
    )
    most_frequent = F.max(struct("n_documents", "template_key")).alias("commonest")
    best_matches = (
        matches.join(
            stage_to_parquet(_count_template_documents(matches, occurrences)),
            _TEMPLATE_KEY,
        )
        .groupBy(_VARIANT_KEY)
        .agg(most_frequent)
    )
    best_matches = stage_to_parquet(best_matches.select(*_VARIANT_KEY, "commonest.*"))
    assigned = stage_to_parquet(
        occurrences.join(_disable_broadcast(best_matches), _VARIANT_KEY)
    )
    first_ids = assigned.groupBy(_TEMPLATE_KEY).agg(F.min("doc_id").alias("first_id"))
    template_lines = assigned.join(
        stage_to_parquet(first_ids.join(_disable_broadcast(templates), _TEMPLATE_KEY)),
        _TEMPLATE_KEY,
    )
    return template_lines.select(
        "doc_id", "line_number", "template", "n_documents", "first_id"
    )


def drop_template_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Return each input row as a `document` struct, with its cleaned `text` and `dropped_lines`.

    With `keep_first`, each template's lines are retained in the document with the smallest id, so
    heavily duplicated text is not lost entirely. Null text stays null, and text with all of its
    lines removed becomes an empty string.
    """
    template_lines = find_template_lines(docs, config)
    lines_to_drop = (
        template_lines.filter(col("doc_id") != col("first_id"))
        if keep_first
        else template_lines
    )
    line_numbers = sort_array(collect_list("line_number")).alias("dropped_lines")
    rows = docs.select(struct("*").alias("document"), "doc_id")
    dropped_by_doc = stage_to_parquet(lines_to_drop.groupBy("doc_id").agg(line_numbers))
    annotated = rows.join(_disable_broadcast(dropped_by_doc), "doc_id", "left").select(
        "document",
        coalesce("dropped_lines", array()).alias("dropped_lines"),
        # Wrap in a generator so the text is split once, rather than once per retained line.
        explode(array(split_lines(col("document.text")))).alias("lines"),
    )
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "dropped_lines"
    )
    text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    return annotated.select("document", text.alias("text"), "dropped_lines")


def _find_frequent_leaves(
    df: DataFrame, n_lines: Column, min_documents: Column
) -> DataFrame:
    """Return each `leaf` with enough lines to contain a recurring template."""
    is_frequent = (n_lines >= F.min(min_documents)).alias("is_busy")
    return df.groupBy("leaf").agg(is_frequent).filter("is_busy").select("leaf")


def _find_recurring_templates(
    variants: DataFrame, occurrences: DataFrame, config: TemplateTreeConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the recurring templates and their matching (variant, template) pairs.

    A frequent template can hide rarer ones in its leaf, so unmatched variants are mined again until
    no leaf yields a new template. Every variant that matches a returned template is paired with one.
    """
    all_templates, all_matches = [], []
    unmatched = grouped = _assign_template_keys(variants, config, 0)
    for iteration in count(1):
        proposed = _propose_templates(grouped)
        cross_group_matches = _filter_matching_pairs(
            _heaviest_template_candidates(grouped, proposed), grouped, proposed, config
        )
        matches = stage_to_parquet(
            grouped.select(*_VARIANT_KEY, "template_key").union(cross_group_matches)
        )
        template_counts = _count_template_documents(matches, occurrences).join(
            _disable_broadcast(proposed), _TEMPLATE_KEY
        )
        is_recurring = col("n_documents") >= config.recurrence(col("template"))
        recurring = stage_to_parquet(template_counts.filter(is_recurring))
        if all_matches and recurring.isEmpty():
            break
        all_templates.append(recurring.select(*_TEMPLATE_KEY, "template"))
        all_matches.append(
            stage_to_parquet(matches.join(recurring, _TEMPLATE_KEY, "semi"))
        )
        unmatched = stage_to_parquet(
            unmatched.join(all_matches[-1], _VARIANT_KEY, "anti")
        )
        frequent_leaves = _find_frequent_leaves(
            unmatched, F.sum("n"), config.recurrence(col("wording"))
        )
        active_leaves = stage_to_parquet(
            frequent_leaves.join(recurring, "leaf", "semi")
        )
        if active_leaves.isEmpty():
            break
        grouped = _assign_template_keys(
            unmatched.join(active_leaves, "leaf", "semi"), config, iteration
        )
        if grouped.isEmpty():
            break
    templates = reduce(DataFrame.unionByName, all_templates)
    remaining_matches = stage_to_parquet(
        _filter_matching_pairs(
            _prefix_filter_candidates(unmatched, templates, config),
            unmatched,
            templates,
            config,
        )
    )
    return templates, reduce(DataFrame.unionByName, all_matches, remaining_matches)


def _assign_template_keys(
    variants: DataFrame, config: TemplateTreeConfig, iteration: int
) -> DataFrame:
    """Assign the same `template_key` to variants with the same signature.

    A signature is a variant's `min_shared` most frequent fields. A variant that shares fewer fields
    with its entire leaf cannot match another, and is retained only if its own document count `n`
    meets the recurrence threshold.
    """
    fields = _explode_constant_fields(variants, "wording")
    shared_fields = _count_field_support(fields).filter(col("n_wordings") > 1)
    ranked = variants.join(
        _sort_fields_by_support(fields, shared_fields, _VARIANT_KEY),
        _VARIANT_KEY,
        "left",
    )
    signature_size = config.min_shared(col("wording"))
    has_signature = array_size("fields") >= signature_size
    signature = when(has_signature, F.slice("fields", 1, signature_size)).otherwise(
        array("key")
    )
    eligible = ranked.filter(
        has_signature | (col("n") >= config.recurrence(col("wording")))
    )
    template_key = xxhash64(lit(iteration), signature).alias("template_key")
    return stage_to_parquet(
        eligible.select(*_VARIANT_KEY, "wording", "n", template_key)
    )


def _propose_templates(grouped: DataFrame) -> DataFrame:
    """Build each group's `template`, keeping tokens with over half its `weight` as constants."""
    exploded = grouped.select(
        "*", posexplode(split("wording", " ")).alias("place", "token")
    )
    counts = exploded.groupBy(*_TEMPLATE_KEY, "place", "token").agg(
        F.sum("n").alias("n")
    )
    majority_token = when(2 * F.max("n") > F.sum("n"), max_by("token", "n")).otherwise(
        WILDCARD
    )
    positions = counts.groupBy(*_TEMPLATE_KEY, "place").agg(
        majority_token.alias("token"), F.sum("n").alias("n")
    )
    tokens = sort_array(collect_list(struct("place", "token")))["token"]
    template = array_join(tokens, " ").alias("template")
    return stage_to_parquet(
        positions.groupBy(_TEMPLATE_KEY).agg(template, F.max("n").alias("weight"))
    )


def _heaviest_template_candidates(grouped: DataFrame, proposed: DataFrame) -> DataFrame:
    """Pair each variant with the highest-weight template for each of its fields, excluding its own.

    Near duplicates produce many similar templates; this consolidates their matches on one of them.
    """
    top_template = F.max(struct("weight", "template_key"))["template_key"].alias(
        "nominee"
    )
    top_by_field = stage_to_parquet(
        _explode_constant_fields(proposed, "template")
        .groupBy("field")
        .agg(top_template)
    )
    pairs = _explode_constant_fields(grouped, "wording").join(
        _disable_broadcast(top_by_field), "field"
    )
    cross_group_pairs = pairs.filter(col("nominee") != col("template_key"))
    return cross_group_pairs.select(*_VARIANT_KEY, col("nominee").alias("template_key"))


def _prefix_filter_candidates(
    variants: DataFrame, templates: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Generate candidate (variant, template) pairs by prefix filtering, with no false negatives.

    A variant sharing k fields with a template must share one outside the template's k - 1 most
    frequent fields.
    """
    fields = _explode_constant_fields(variants.drop("template_key"), "wording")
    ranked = _sort_fields_by_support(
        _explode_constant_fields(templates, "template"),
        _count_field_support(fields),
        _TEMPLATE_KEY,
    )
    rare_fields = F.slice("fields", config.min_shared(col("template")), size("fields"))
    probes = templates.join(ranked, _TEMPLATE_KEY).withColumn(
        "field", explode(rare_fields)
    )
    pairs = fields.join(
        stage_to_parquet(probes.select("field", "template_key")), "field"
    )
    return pairs.select(*_VARIANT_KEY, "template_key")


def _filter_matching_pairs(
    pairs: DataFrame,
    variants: DataFrame,
    templates: DataFrame,
    config: TemplateTreeConfig,
) -> DataFrame:
    """Return the pairs whose variant and template share enough constant tokens."""
    candidates = pairs.groupBy(_VARIANT_KEY).agg(
        collect_set("template_key").alias("offers")
    )
    joined = (
        candidates.join(_disable_broadcast(variants), _VARIANT_KEY)
        .select(*_VARIANT_KEY, "wording", explode("offers").alias("template_key"))
        .join(_disable_broadcast(templates), _TEMPLATE_KEY)
    )
    shared_tokens = zip_with(
        split("wording", " "),
        split("template", " "),
        lambda token, template_token: when(token == template_token, token).otherwise(
            WILDCARD
        ),
    )
    matches = joined.filter(
        _count_constants(shared_tokens) >= config.min_shared(col("wording"))
    )
    return matches.select(*_VARIANT_KEY, "template_key")


def _count_template_documents(matches: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Count the distinct documents with a variant matching each template, as `n_documents`."""
    matched_lines = occurrences.join(_disable_broadcast(matches), _VARIANT_KEY)
    return matched_lines.groupBy(_TEMPLATE_KEY).agg(
        count_distinct("doc_id").alias("n_documents")
    )


def _explode_constant_fields(df: DataFrame, text_col: str) -> DataFrame:
    """Explode a text column into one row per constant token, with its `place` and `field` hash."""
    exploded = df.select("*", posexplode(split(text_col, " ")).alias("place", "token"))
    constants = exploded.filter(col("token") != WILDCARD)
    return constants.withColumn("field", xxhash64("leaf", "place", "token"))


def _count_field_support(fields: DataFrame) -> DataFrame:
    counts = F.sum("n").alias("support"), F.count("*").alias("n_wordings")
    return fields.groupBy("field").agg(*counts)


def _sort_fields_by_support(
    fields: DataFrame, support: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Collect each group's `fields` that appear in `support`, sorted by descending support."""
    ranked = sort_array(collect_list(struct(-col("support"), "place", "field")))
    with_support = fields.join(
        _disable_broadcast(stage_to_parquet(support.select("field", "support"))),
        "field",
    )
    return _disable_broadcast(
        with_support.groupBy(group_keys).agg(ranked["field"].alias("fields"))
    )


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Avoid broadcasting a table that grows with the corpus and far exceeds its on-disk size."""
    return df.hint("merge")


def _mask_variable_tokens(tokens: Column) -> Column:
    return transform(
        tokens,
        lambda token: when(token.rlike(_VARIABLE_TOKEN), WILDCARD).otherwise(token),
    )


def _count_tokens(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(" "))) + 1


def _count_constants(tokens: Column) -> Column:
    return size(array_remove(tokens, WILDCARD))
