"""Synthetic PII training examples for a corpus with no annotated spans.

Fake PII values and hard negatives are inserted into snippets of the corpus, with and without
context keywords. A model trained on them only learns these formats, so prefer real annotations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence

from reelmart.llm.pii_candidates import CONTEXT_KEYWORDS
from reelmart.llm.span_sql import luhn_sum_sql
from reelmart.sources.scratch import spill

# Value templates by kind: # is a digit, % a hex digit, ~ a letter, ! a valid Luhn check digit and
# ? an invalid one. Templates under "other" are negative (non-PII) examples.
PII_TEMPLATES = {
    "email": (
        "~~~~~.~~~@~~~~~.com",
        "~~~~## [at] ~~~~~ [dot] org",
        "~~~~~(at)~~~~.net",
        "~~~.~~~~ @ ~~~~~~.com",
    ),
    "ip": ("1##.##.#.1##", "2001:%%%%:%%%:%%%%:%%:%%%%:%%%%:%%%", "2%%%:%%%::%%%%:%%"),
    "card": (
        "4##############!",
        "4### #### #### ###!",
        "52##-####-####-###!",
        "4###.####.####.###!",
        "37## ###### ####!",
        "34############!",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+44 ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
    ),
    "other": (
        "###############?",
        "4##############?",
        "#### #### #### ###?",
        "##############?",
        "1############",
        "978-#-####-####-#",
        "20##-0#-1#",
        "20##-####-####-##",
        "1#:3#:4#",
        "%%:%%:%%:%%:%%:%%",
        "#.##.9##.####",
        "## @ #.##",
        "~~-###-###-####-##",
        "19## 19## 20##",
        "## ### ###",
        "####",
    ),
}
SNIPPET_CHARS = 40


def generate_synthetic_examples(
    docs: DataFrame, max_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate up to `max_examples` (text, spans) rows from at most that many sampled documents."""
    prefixes_df = docs.selectExpr(
        f"xxhash64({seed}, text) AS lot",
        f"regexp_replace(left(nvl(text, ''), {2 * SNIPPET_CHARS}), '[0-9@]', '') AS snippet",
    )
    snippets_df = spill(prefixes_df.orderBy("lot").limit(max_examples).distinct())
    examples_per_snippet = max_examples // max(snippets_df.count(), 1)
    templates_sql = ", ".join(
        f"named_struct('kind', '{kind}', 'shape', '{template}', 'cues', array{CONTEXT_KEYWORDS[kind]})"
        for kind, templates in PII_TEMPLATES.items()
        for template in templates
    )
    value_sql = f"""array_join(transform(split(shape, ''), (mark, i) -> CASE mark
        WHEN '#' THEN string({_random_index_sql(10, "i")})
        WHEN '%' THEN lower(hex({_random_index_sql(16, "i")}))
        WHEN '~' THEN chr(97 + {_random_index_sql(26, "i")})
        ELSE mark END), '')"""
    check_digit_sql = "1000 - " + luhn_sum_sql(
        "regexp_replace(value, '[^0-9]', '') || '0'"
    )
    keyword_sql = f"cues[{_random_index_sql('size(cues)', -2)}] || array(' ', ': ', ' is ')[{_random_index_sql(3, -3)}]"
    return (
        snippets_df.withColumn(
            "repeat", explode(sequence(lit(1), lit(examples_per_snippet)))
        )
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "lot", "repeat")
        .withColumn("formats", expr(f"array({templates_sql})"))
        .selectExpr(
            "*", f"inline(array(formats[{_random_index_sql('size(formats)', -1)}]))"
        )
        .withColumn("value", expr(value_sql))
        .withColumn("check", expr(check_digit_sql))
        .selectExpr(
            "kind",
            f"""replace(replace(value, '!', string(check % 10)),
                '?', string((check + 1 + {_random_index_sql(9, -4)}) % 10)) AS value""",
            f"left(snippet, {SNIPPET_CHARS}) || ' ' || if({_random_index_sql(2, -5)} = 0, '', {keyword_sql}) AS before",
            f"""array(' ', '. ', ', ', ' 12000000 ')[{_random_index_sql(4, -6)}]
                || substring(snippet, {SNIPPET_CHARS + 1}) AS after""",
        )
        .selectExpr(
            "before || value || after AS text",
            """filter(
                array(struct(length(before) AS start, length(before || value) AS end, kind)),
                span -> span.kind != 'other') AS spans""",
        )
    )


def _random_index_sql(num_choices: int | str, salt: int | str) -> str:
    return f"int(pmod(xxhash64(lot, repeat, {salt}), {num_choices}))"
