"""SQL for high-recall PII candidate generation and feature extraction.

The patterns use possessive quantifiers and only start at valid match boundaries, so very long runs
of letters or digits cannot make Java's regex engine backtrack or overflow its stack.
"""

from typing import NamedTuple

from reelmart.llm.span_sql import let_sql, regex_matches_sql, luhn_sum_sql

PII_KINDS = ("email", "ip", "card", "phone")


class CandidateGenerator(NamedTuple):
    """A regex for one PII kind. If `strict`, matches that pass validation are marked `certain`."""

    kind: str
    pattern: str
    strict: bool = False


EMAIL_LOCAL_PART_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
SPELLED_AT = r" ?[\[({](?i:at)[\])}] ?"
SPELLED_DOT = r" ?[\[({](?i:dot)[\])}] ?"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"{EMAIL_LOCAL_PART_PATTERN}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        strict=True,
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", strict=True),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", strict=True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", strict=True),
    CandidateGenerator(
        "email",
        rf"{EMAIL_LOCAL_PART_PATTERN}(?:{SPELLED_AT}| @ )[A-Za-z0-9-]++(?:(?:\.|{SPELLED_DOT})[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+"
    ),
    CandidateGenerator(
        "card", r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4,6}){2,3})(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-])"
        r"[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
    ),
)
# Every pattern requires one of these characters, so the many texts with none are scanned only once.
PREFILTER_PATTERN = r"[0-9@:\[({]"

# Keywords that typically precede each kind of PII. Those under "other" precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "server", "client"),
    "card": ("card", "visa", "mastercard", "amex", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "other": ("order", "invoice", "isbn", "version", "serial", "tracking", "part"),
}

# The SQL predicates below expect a match `m`, its generator `g` and its `digits` to be in scope.
IS_VALID_SQL = f"""CASE g.kind
    WHEN 'ip' THEN forall(split(m.value, '[.]'),
        part -> part RLIKE '^0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$')
    WHEN 'card' THEN length(digits) BETWEEN 16 AND 19 AND {luhn_sum_sql("digits")} % 10 = 0
    WHEN 'phone' THEN length(digits) BETWEEN 8 AND 15
    ELSE true END"""


def _preceded_by_keyword_sql(keywords: tuple[str, ...]) -> str:
    return rf"m.before RLIKE r'(?i)\b({'|'.join(keywords)})\b'"


FEATURE_EXPRESSIONS = (
    *(f"g.kind = '{kind}'" for kind in PII_KINDS),
    f"g.strict AND {IS_VALID_SQL}",
    f"g.strict AND NOT {IS_VALID_SQL}",
    *(f"length(digits) >= {count}" for count in (8, 10, 12, 14, 16, 17)),
    f"length(digits) BETWEEN 13 AND 19 AND {luhn_sum_sql('digits')} % 10 = 0",
    "length(digits) >= 13 AND digits RLIKE '^(4|5[1-5]|3[47]|6)'",
    "startswith(m.value, '+')",
    *(f"contains(m.value, '{separator}')" for separator in ("(", ".", "-", " ", "::")),
    *(f"regexp_count(m.value, '[0-9A-Za-z]+') >= {count}" for count in (3, 4, 5, 8)),
    "m.value RLIKE '[A-Za-z]{2}$'",
    r"m.before RLIKE r'([\w/#=]|[0-9][ .-])\z'",
    r"m.after RLIKE r'^(\w|[.-][0-9])'",
    "CASE g.kind "
    + " ".join(
        f"WHEN '{k}' THEN {_preceded_by_keyword_sql(CONTEXT_KEYWORDS[k])}"
        for k in PII_KINDS
    )
    + " END",
    _preceded_by_keyword_sql(CONTEXT_KEYWORDS["other"]),
)


def candidates_sql(text: str) -> str:
    """Build SQL for an array of (start, end, kind, certain, features) candidates.

    The array combines the matches of all generators, so spans may overlap.
    """
    features_sql = " + ".join(
        f"if({predicate}, {1 << bit}L, 0L)"
        for bit, predicate in enumerate(FEATURE_EXPRESSIONS)
    )
    candidate_struct_sql = let_sql(
        "digits",
        "regexp_replace(m.value, '[^0-9]+', '')",
        f"""named_struct('start', m.start, 'end', m.end, 'kind', g.kind,
            'certain', g.strict AND {IS_VALID_SQL}, 'features', {features_sql})""",
    )
    generators_sql = ", ".join(
        f"""named_struct('kind', '{kind}', 'strict', {strict},
            'matches', {regex_matches_sql(text, "r'" + pattern + "'")})"""
        for kind, pattern, strict in CANDIDATE_GENERATORS
    )
    flattened_sql = f"flatten(transform(array({generators_sql}), g -> transform(g.matches, m -> {candidate_struct_sql})))"
    return f"if({text} RLIKE r'{PREFILTER_PATTERN}', {flattened_sql}, array())"
