"""Pseudonymise personal data (PII) with keyed surrogates, using only DataFrame operations.

Replacement is format-preserving so that text stays natural: a phone number keeps its layout, and a name keeps its
gender and script. Mentions are normalised first, so an entity has the same surrogate across the corpus regardless
of formatting. Surrogates are checked against each other and against all real values in the corpus, and are
regenerated until there are no collisions. Known given names are permuted instead.

Detection is regex-based. A person is detected by a known given name or a title followed by a capitalised word.
Standalone occurrences of the parts of that name in the same document are also replaced. Other names are not detected.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    split,
    str_to_map,
    struct,
    when,
    zip_with,
)

from cardloom.llm import surrogates
from cardloom.llm.documents import (
    left_join_skewed,
    bind_value,
    extract_matches,
    evaluate_once,
    packed,
    flatten_row,
)
from cardloom.llm.person_names import GIVEN_NAMES, TITLES, build_given_name_mapping
from cardloom.operators.reshape import union_all
from cardloom.sources.scratch import store


@dataclass(frozen=True)
class EntityType:
    """Detection patterns and surrogate generator for one type of PII.

    A mention is a ``label`` prefix, which is preserved, followed by a ``value``. ``compact`` values are compared
    by their alphanumeric characters only.
    """

    name: str
    value: str
    invent: Callable[[Column, Column, Column], Column]
    label: str = ""
    compact: bool = False
    caseless: bool = False


_EMAIL = r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@[\p{L}\d.-]{1,250}\.\p{L}{2,24}"
_IBAN = r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"
# Check digits are not validated, because a mistyped card number leaks nearly as much as a valid one.
_CARD = r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_COUNTRY_CODE = r"\+(?:[17]|\d{2,3}(?=\D)|\d\d)[ .-]?"
_NATIONAL_NUMBER = r"(?:(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4})"
# Access key prefixes used by well-known services.
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|[sp]k_(?:live|test)_|sk-|xox[abp]-)"
_SECRET_NAME = r"(?i:pass(?:word|wd)|pwd|secret|token|(?:api|access|secret)[_-]?key)"
_ASSIGNMENT = r"""["']? ?(?:= ?["']?|: ?["']|: ?(?=\S{0,40}\d))"""

ENTITY_TYPES = (
    EntityType("email", _EMAIL, surrogates.email_address, caseless=True),
    EntityType("secret", r"[\w-]{16,}+", surrogates.scrambled, label=_KEY_PREFIX),
    EntityType(
        "secret",
        r"""[^\s"',;]{5,}[^\s"',;.]""",
        surrogates.scrambled,
        label=_SECRET_NAME + _ASSIGNMENT,
    ),
    EntityType("iban", _IBAN, surrogates.bank_account, compact=True),
    EntityType("card", _CARD, surrogates.card_number, compact=True),
    EntityType(
        "ssn", r"\d{3}-\d\d-\d{4}", surrogates.social_security_number, compact=True
    ),
    EntityType(
        "ipv4",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        surrogates.ipv4_address,
    ),
    EntityType(
        "ipv6",
        r"\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}+){7}",
        surrogates.scrambled,
        caseless=True,
    ),
    EntityType(
        "phone",
        _NATIONAL_NUMBER,
        surrogates.phone_number,
        label=r"(?:\+1[ .-]?)?",
        compact=True,
    ),
    EntityType(
        "phone",
        r"\(?\d(?:[ ()-]{0,2}\d){6,13}(?!\.\d)",
        surrogates.phone_number,
        label=_COUNTRY_CODE,
        compact=True,
    ),
)

# A value's surrogate grows by one character after every ATTEMPTS_PER_LENGTH collisions, up to MAX_ATTEMPTS attempts.
ATTEMPTS_PER_LENGTH = 4
MAX_ATTEMPTS = 64

_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_GIVEN_NAME = "|".join(chain(*GIVEN_NAMES.values()))
_TITLE = "|".join(map(re.escape, TITLES))
_NAME_PREFIX = f"{_TITLE}|{_GIVEN_NAME}"
_PERSON = rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_NAME_PREFIX}) (?:(?:{_NAME_PREFIX}|\p{{Lu}}\.) ){{0,3}}{_NAME}(?!\p{{L}})"
_STRUCTURED_PII = rf"(?<!\p{{Alnum}})(?:{'|'.join(entity_type.label + entity_type.value for entity_type in ENTITY_TYPES)})(?!\p{{Alnum}})"


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add ``entities``, the ``kind`` and ``surrogate`` of each mention.

    Anyone who knows ``key`` can test guesses of the real values, and the key is visible in Spark query plans. The
    result depends on the key and the set of values in the corpus, not on row order or partitioning.

    Texts without PII, including null and empty ones, are unchanged and never shuffled. Texts are searched in full
    regardless of length. If two patterns match at the same position, the first in ``ENTITY_TYPES`` takes precedence.
    Other columns pass through, except an existing ``entities`` column. Duplicate rows are preserved, and empty input
    produces empty output.
    """
    if not key:
        raise ValueError("the key must not be empty")
    packed_docs = packed(docs)
    text = col("row.text")
    has_pii = coalesce(text.rlike(_STRUCTURED_PII) | text.rlike(_PERSON), lit(False))
    pii_docs = packed_docs.filter(has_pii).withColumn(
        "pattern", evaluate_once(_build_pii_pattern(text))
    )
    pii_docs = store(
        pii_docs.select(
            monotonically_increasing_id().alias("serial"),
            col("row").withField("text", lit("")).alias("row"),
            split(text, col("pattern")).alias("between"),
            regexp_extract_all(text, "pattern", 0).alias("mentions"),
        )
    )
    mentions = pii_docs.select(
        "serial", posexplode("mentions").alias("place", "mention")
    )
    mentions = store(
        mentions.select(
            "serial", "place", inline(array(_parse_mention(col("mention"))))
        )
    )
    surrogate_table = _build_surrogate_table(
        store(mentions.select("kind", "value").distinct()), key
    )
    mapped_mentions = left_join_skewed(
        mentions, surrogate_table, ["kind", "value"], "serial"
    )

    formatted = when(
        col("compact"),
        surrogates.apply_mention_format(col("written"), col("surrogate")),
    )
    entity = struct(
        "kind",
        concat("label", formatted.otherwise(col("surrogate"))).alias("surrogate"),
    )
    sorted_entities = sort_array(collect_list(struct("place", entity.alias("entity"))))[
        "entity"
    ]
    joined = pii_docs.join(
        mapped_mentions.groupBy("serial").agg(sorted_entities.alias("entities")),
        "serial",
        "left",
    )
    entities = coalesce("entities", array())
    segments = zip_with(
        "between",
        entities["surrogate"],
        lambda prefix, surrogate: concat_ws("", prefix, surrogate),
    )
    pseudonymised = flatten_row(joined, text=concat_ws("", segments), entities=entities)
    return pseudonymised.union(
        flatten_row(packed_docs.filter(~has_pii), entities=array())
    )


def _build_pii_pattern(text: Column) -> Column:
    """Build a per-document regex matching structured PII and the parts of each person name detected in ``text``."""
    words = extract_matches(concat_ws(" ", extract_matches(text, _PERSON)), _NAME)
    name_parts = sort_array(
        array_except(words, lit([title.rstrip(".") for title in TITLES])), asc=False
    )
    name_pattern = concat(
        lit(r"(?<!\p{L})(?:"),
        nullif(concat_ws("|", name_parts), lit("")),
        lit(r")(?!\p{L})"),
    )
    return concat_ws("|", lit(_STRUCTURED_PII), name_pattern)


def _parse_mention(mention: Column) -> Column:
    """Parse a mention into ``kind``, ``label``, ``written`` (raw value), ``value`` (normalised) and ``compact``."""

    def build_struct(
        kind: Column, raw_value: Column, value: Column, compact: bool
    ) -> Column:
        label = left(mention, length(mention) - length(raw_value))
        fields = {
            "kind": kind,
            "label": label,
            "written": raw_value,
            "value": value,
            "compact": lit(compact),
        }
        return struct(*(column.alias(name) for name, column in fields.items()))

    def try_parse(entity_type: EntityType) -> Column:
        def parse_value(raw_value: Column) -> Column:
            value = (
                regexp_replace(raw_value, r"\P{Alnum}", "")
                if entity_type.compact
                else raw_value
            )
            value = lower(value) if entity_type.caseless else value
            return when(
                raw_value != "",
                build_struct(
                    lit(entity_type.name), raw_value, value, entity_type.compact
                ),
            )

        return bind_value(
            regexp_extract(mention, f"^{entity_type.label}({entity_type.value})$", 1),
            parse_value,
        )

    name_kind = when(mention.rlike(f"^(?:{_GIVEN_NAME})$"), "given_name").otherwise(
        "surname"
    )
    return coalesce(
        *map(try_parse, ENTITY_TYPES), build_struct(name_kind, mention, mention, False)
    )


def _build_surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each ``kind`` and ``value``. On collision, all but the smallest pair retry."""
    given_name_map = str_to_map(
        lit(
            ",".join(
                f"{name}:{surrogate}"
                for name, surrogate in build_given_name_mapping(key).items()
            )
        )
    )
    is_given_name = col("kind") == "given_name"
    assigned_dfs = [
        values.filter(is_given_name).withColumn(
            "surrogate", given_name_map[col("value")]
        )
    ]
    pending = values.filter(~is_given_name)
    real_values = values.select(col("value").alias("surrogate"))

    generators = {
        entity_type.name: entity_type.invent for entity_type in ENTITY_TYPES
    } | {"surname": surrogates.surname}
    inputs = col("value"), col("seed"), col("extra")
    candidate = coalesce(
        *(
            when(col("kind") == name, generate(*inputs))
            for name, generate in generators.items()
        )
    )
    for attempt in range(MAX_ATTEMPTS):
        inner_hash = sha2(
            concat_ws("\n", lit(key), "kind", "value", lit(str(attempt))), 256
        )
        seeded = pending.select(
            "*",
            evaluate_once(sha2(concat(lit(key), inner_hash), 256)).alias("seed"),
            lit(attempt // ATTEMPTS_PER_LENGTH).alias("extra"),
        )
        reserved = union_all(
            [real_values, *(df.select("surrogate") for df in assigned_dfs)]
        )
        available = seeded.select(
            "kind", "value", evaluate_once(candidate).alias("surrogate")
        ).join(reserved, "surrogate", "left_anti")
        deduplicated = available.groupBy("surrogate").agg(
            F.min(struct("kind", "value")).alias("winner")
        )
        assigned_dfs.append(store(deduplicated.select("winner.*", "surrogate")))
        pending = store(pending.join(assigned_dfs[-1], ["kind", "value"], "left_anti"))
        if pending.isEmpty():
            return union_all(assigned_dfs)
    raise ValueError(
        f"no free surrogate was found for a value of kind {pending.first().kind}"
    )
