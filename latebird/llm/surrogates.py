"""Pseudonymize personal data and secrets with keyed, format-preserving surrogates in pure Spark SQL.

Mentions are normalized to entities, so "555-010-4477" and "+1 (555) 010-4477" are the same entity.
Each entity's surrogate is generated from a keyed hash, and regenerated while it collides with a real
entity or another entity's surrogate. The surrogate is then formatted to match each mention.
"""

import hmac
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    element_at,
    format_string,
    get,
    inline,
    left,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from latebird.llm.entities import (
    ALPHABETS,
    ENTITY_PATTERNS,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    MENTION_PATTERN,
    WORD_END,
    WORD_START,
)
from latebird.llm.tables import deduplicate_by_id, checkpoint_and_free_shuffles
from latebird.operators.joins import salted_join

_FORMAT_PRESERVING_ATTEMPTS = 12
_NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]"


def replace_personal_data(
    docs: DataFrame, secret: str, count_column: str | None = None
) -> DataFrame:
    """Replace personal data in ``text`` with surrogates, counting them in ``count_column`` if set.

    Replaces e-mail, IP and MAC addresses, phone, card, bank account and social security numbers,
    passwords, access keys, web tokens and private keys, and names that follow a title or a listed
    given name. Both parts of such a name are also replaced where they appear alone in the same
    document. Surrogates preserve script, case, separators, country codes and a name's gender, and
    cards and bank accounts get valid check digits. The expanded and compressed forms of an IPv6
    address count as two entities.

    Entities map one-to-one to surrogates across the corpus, and no surrogate is a real entity.
    Given names are permuted within their list. Surrogates only grow longer when a format runs out
    of unused values. Runs with the same ``secret`` produce the same surrogates, except where a
    collision in the corpus forces a retry.

    Texts with no matches, including nulls, are returned unchanged and are not shuffled. Ids are
    handled by ``deduplicate_by_id``, other columns pass through regardless of name, and empty input
    gives empty output.
    """
    rows = deduplicate_by_id(docs, "doc_id", "text").select(
        struct("*").alias("row"), "doc_id", col("text").cast("string")
    )
    has_mention = coalesce(col("text").rlike(MENTION_PATTERN), lit(False))
    matched_docs = checkpoint_and_free_shuffles(
        _extract_mentions(rows.filter(has_mention))
    )
    exploded_mentions = posexplode("mentions").alias("place", "mention")
    mentions = checkpoint_and_free_shuffles(
        _parse_mentions(matched_docs.select("doc_id", "given", exploded_mentions))
    )
    # Literals are visible in the query plan, so use a derived key rather than the secret itself.
    key = hmac.new(secret.encode(), b"surrogates", "sha256").hexdigest()
    surrogates = _assign_surrogates(
        mentions.filter("value != ''").select("kind", "entity").distinct(), key
    )

    replacement = concat_ws(
        "", _swap_given_names(col("cue"), secret), _format_surrogate()
    )
    replacements = (
        salted_join(mentions, surrogates, ["kind", "entity"], "left")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("place", replacement.alias("new")))).alias(
                "all"
            )
        )
    )
    text_parts = zip_with("gaps", "all.new", lambda gap, new: concat_ws("", gap, new))
    rewritten = matched_docs.join(replacements, "doc_id").select(
        col("row").withField("text", array_join(text_parts, "")).alias("row"),
        size("all").cast("long").alias("replaced"),
    )
    result = rewritten.union(rows.filter(~has_mention).select("row", lit(0)))
    row = (
        col("row").withField(count_column, col("replaced"))
        if count_column
        else col("row")
    )
    return result.select(row.alias("row")).select("row.*")


def _anchored_pattern(pattern_index: int) -> str:
    pattern = ENTITY_PATTERNS[pattern_index]
    return f"^({pattern.cue})({pattern.value})$"


def _extract_mentions(df: DataFrame) -> DataFrame:
    """Split each text into its ``mentions`` and the ``gaps`` around them.

    ``given`` lists the given names found in the text, excluding any it also uses as a surname.
    """
    name_pattern = _anchored_pattern(
        [pattern.kind for pattern in ENTITY_PATTERNS].index("name")
    )

    def extract_name_parts(group: int) -> Column:
        parts = transform(
            "found", lambda mention: regexp_extract(mention, name_pattern, group)
        )
        return array_remove(array_distinct(parts), "")

    known_names = split(lit(" ".join(GIVEN_NAMES.values())), " ")
    given_names = array_intersect(
        known_names, split(array_join(extract_name_parts(1), ""), " ")
    )
    names = array_join(concat("surnames", "given"), "|")
    extended_pattern = concat(
        lit(f"{MENTION_PATTERN}|{WORD_START}(?:"), names, lit(f"){WORD_END}")
    )
    has_names = size("surnames") > 0
    return (
        df.withColumn("found", regexp_extract_all("text", lit(MENTION_PATTERN), 0))
        .withColumn("surnames", extract_name_parts(2))
        .withColumn("given", array_except(given_names, "surnames"))
        .select(
            col("row").withField("text", lit("")).alias("row"),
            "doc_id",
            "given",
            when(has_names, regexp_extract_all("text", extended_pattern, 0))
            .otherwise(col("found"))
            .alias("mentions"),
            split(
                "text", when(has_names, extended_pattern).otherwise(MENTION_PATTERN), -1
            ).alias("gaps"),
        )
    )


def _parse_mentions(mentions: DataFrame) -> DataFrame:
    """Parse each mention into its ``kind``, ``cue``, ``value`` and normalized ``entity``.

    A standalone surname has an empty cue, and a standalone given name has an empty value.
    """

    def build_parts(kind: str, cue: Column, value: Column) -> Column:
        return struct(lit(kind).alias("kind"), cue.alias("cue"), value.alias("value"))

    mention = col("mention")
    kind = col("kind")
    value = col("value")
    candidates = [
        when(
            mention.rlike(_anchored_pattern(i)),
            build_parts(
                pattern.kind,
                *(
                    regexp_extract(mention, _anchored_pattern(i), group)
                    for group in (1, 2)
                ),
            ),
        )
        for i, pattern in enumerate(ENTITY_PATTERNS)
    ]
    candidates.append(
        when(array_contains("given", mention), build_parts("name", mention, lit("")))
    )
    alphanumeric = regexp_replace(value, _NOT_ALPHANUMERIC, "")
    entity = when(kind.isin("email", "name", "ip", "device"), F.lower(value)).otherwise(
        alphanumeric
    )
    return (
        mentions.withColumn(
            "parts", coalesce(*candidates, build_parts("name", lit(""), mention))
        )
        .select("doc_id", "place", "parts.*")
        .withColumn("entity", entity)
    )


def _assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Return ``kind``, ``entity`` and ``surrogate``. On a collision, the smallest entity has priority."""
    pending = checkpoint_and_free_shuffles(entities)
    real_values = pending.withColumnRenamed("entity", "surrogate")
    assigned = pending.withColumn("surrogate", col("entity")).limit(0)
    collision_window = Window.partitionBy("kind", "surrogate")
    for attempt in count():
        reserved = real_values.union(assigned.drop("entity")).withColumn(
            "taken", lit(True)
        )
        is_accepted = col("taken").isNull() & (
            col("entity") == F.min("entity").over(collision_window)
        )
        candidates = _generate_surrogates(pending, key, attempt).join(
            reserved, ["kind", "surrogate"], "left"
        )
        candidates = checkpoint_and_free_shuffles(
            candidates.select("kind", "entity", "surrogate", is_accepted.alias("wins"))
        )
        assigned = assigned.union(candidates.filter("wins").drop("wins"))
        pending = candidates.filter("NOT wins").select("kind", "entity")
        if not pending.count():
            return assigned


def _generate_surrogates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add a format-preserving ``surrogate`` that depends only on the entity, key and attempt."""
    kind, entity = col("kind"), col("entity")
    seed = sha2(concat_ws("\n", lit(key), lit(attempt), kind, entity), 256)
    suffix = (
        when(kind == "email", regexp_extract(entity, r"\.\p{L}+$", 0))
        .when(
            kind == "name",
            regexp_extract(entity, f"(?<=...)(?:{GENDERED_ENDINGS})$", 0),
        )
        .otherwise("")
    )
    extra_length = max(attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS, 0)
    stem = left(entity, length(entity) - length("ending"))
    template = concat(repeat(substring(entity, 1, 1), extra_length), stem)

    def choose_index(position: Column, num_choices: Column) -> Column:
        return pmod(xxhash64("seed", position), num_choices).cast("int")

    def replace_char(char: Column, position: Column) -> Column:
        lower = F.lower(char)
        alphabet = coalesce(
            when(col("is_hex") & lower.rlike("[a-f]"), "abcdef"),
            *(
                when(lower.rlike(char_class), letters)
                for char_class, letters in ALPHABETS
            ),
            char,
        )
        return _match_case(
            char, substring(alphabet, choose_index(position, length(alphabet)) + 1, 1)
        )

    def replace_octet(octet: Column, position: Column) -> Column:
        num_digits = length(octet)
        min_value, num_choices = (
            element_at(lit(x), num_digits) for x in ([1, 10, 100], [9, 90, 155])
        )
        return (
            choose_index(position, lit(256 << extra_length - 1))
            if extra_length
            else min_value + choose_index(position, num_choices)
        )

    generated = col("drawn")
    card = concat(substring(entity, 1, 1), substring(generated, 3, length(generated)))
    country = substring(entity, 1, 2)
    account = substring(generated, 5, length(generated))
    surrogate = (
        when(
            kind == "ip", concat_ws(".", transform(split(entity, r"\."), replace_octet))
        )
        .when(kind == "card", concat(card, _luhn_digit(card)))
        .when(kind == "iban", concat(country, _iban_digits(country, account), account))
        .otherwise(concat(generated, "ending"))
    )
    is_hex = (kind == "device") | (kind == "secret") & entity.rlike(r"^\p{XDigit}+$")
    return (
        entities.withColumns({"seed": seed, "ending": suffix, "is_hex": is_hex})
        .select(inline(array(struct("*"))))
        .withColumn(
            "drawn", array_join(transform(split(template, ""), replace_char), "")
        )
        .select("kind", "entity", surrogate.alias("surrogate"))
    )


def _luhn_digit(digits: Column) -> Column:
    def is_valid(check_digit: Column) -> Column:
        return call_function("luhn_check", concat(digits, check_digit))

    return get(F.filter(lit(list("0123456789")), is_valid), 0)


def _iban_digits(country: Column, account: Column) -> Column:
    """Compute the two ISO 13616 check digits, mapping letters to the values 10 to 35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return format_string("%02d", 98 - remainder)


def _match_case(original: Column, char: Column) -> Column:
    return when(original != F.lower(original), upper(char)).otherwise(char)


def _format_surrogate() -> Column:
    """Apply the separators and case of the mention's value to the surrogate's letters and digits."""

    def append_char(acc: Column, char: Column) -> Column:
        is_alphanumeric = ~char.rlike(_NOT_ALPHANUMERIC)
        output_char = when(
            is_alphanumeric, _match_case(char, substring(acc.rest, 1, 1))
        ).otherwise(char)
        remaining = substr(acc.rest, is_alphanumeric.cast("int") + 1)
        return struct(
            concat(acc.done, output_char).alias("done"), remaining.alias("rest")
        )

    characters = regexp_replace("surrogate", _NOT_ALPHANUMERIC, "")
    initial = struct(lit("").alias("done"), characters.alias("rest"))
    formatted = aggregate(
        split("value", ""), initial, append_char, lambda acc: concat(acc.done, acc.rest)
    )
    return when(col("kind") == "ip", col("surrogate")).otherwise(formatted)


def _swap_given_names(cue: Column, secret: str) -> Column:
    """Replace each known given name using a keyed cyclic permutation of its own list."""
    replacements = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.split(),
            key=lambda x: hmac.digest(secret.encode(), x.encode(), "sha256"),
        )
        replacements |= zip(cycle, cycle[1:] + cycle[:1])
    name_map = str_to_map(
        lit(",".join(f"{old}:{new}" for old, new in replacements.items()))
    )
    words = transform(
        split(cue, " "), lambda x: coalesce(try_element_at(name_map, x), x)
    )
    return when(col("kind") == "name", array_join(words, " ")).otherwise(cue)
