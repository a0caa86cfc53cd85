"""SQL builders that locate regex matches in time linear in text length, regardless of match count.

Spark's regex functions return matches but not their offsets, so offsets are derived from a prefix
sum over the lengths of the matches and the gaps between them.
"""

SCAN_CHUNK_SIZE = 256
CONTEXT_CHARS = 32


def let_sql(name: str, value: str, body: str) -> str:
    """Build a let binding of `name` to `value` in `body`, so `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(numbers: str, combine: str) -> str:
    """Build SQL for an exclusive prefix scan of `numbers`, starting from 0.

    `combine` is a SQL expression over the accumulator `a` and the element `b`. Appending to an
    array copies it, so long arrays are scanned in chunks.
    """

    def scan_sql(values: str, initial: str) -> str:
        next_value_sql = (
            f"aggregate(array(number), element_at(done, -1), (a, b) -> {combine})"
        )
        return f"aggregate({values}, array({initial}), (done, number) -> done || array({next_value_sql}))"

    chunks_sql = f"""transform(sequence(0, size(numbers) div {SCAN_CHUNK_SIZE}),
        n -> slice(numbers, int(n) * {SCAN_CHUNK_SIZE} + 1, {SCAN_CHUNK_SIZE}))"""
    totals_sql = f"transform(chunks, chunk -> aggregate(chunk, 0, (a, b) -> {combine}))"
    chunk_scans_sql = f"""flatten(transform(chunks,
        (chunk, n) -> slice({scan_sql("chunk", "bases[n]")}, 1, size(chunk))))"""
    return let_sql(
        "numbers",
        numbers,
        let_sql(
            "chunks",
            chunks_sql,
            let_sql("bases", scan_sql(totals_sql, "0"), chunk_scans_sql),
        ),
    )


def regex_matches_sql(text: str, pattern: str) -> str:
    """Build SQL for the leftmost, non-overlapping matches as (start, end, value, before, after).

    Offsets are zero-based code points, with an exclusive end. The pattern must not match the empty
    string.
    """
    spans_sql = f"""transform(hits, (hit, i) -> named_struct(
        'start', offsets[i] + length(gaps[i]),
        'end', offsets[i] + length(gaps[i]) + length(hit),
        'value', hit,
        'before', substring(nvl(get(hits, i - 1), '') || gaps[i], -{CONTEXT_CHARS}),
        'after', substring(gaps[i + 1] || nvl(get(hits, i + 1), ''), 1, {CONTEXT_CHARS})))"""
    offsets_sql = prefix_scan_sql(
        "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))", "a + b"
    )
    body_sql = let_sql(
        "gaps", f"split({text}, {pattern})", let_sql("offsets", offsets_sql, spans_sql)
    )
    matches_sql = f"regexp_extract_all({text}, {pattern}, 0)"
    return let_sql("hits", matches_sql, f"if(size(hits) = 0, array(), {body_sql})")


def luhn_sum_sql(digits: str) -> str:
    """Build SQL for the Luhn sum of a short digit string. Valid numbers sum to a multiple of 10."""
    return f"""aggregate(
        transform(split(reverse({digits}), ''), (digit, place) ->
            ascii(if(place % 2 = 0, digit, translate(digit, '0123456789', '0246813579'))) - 48),
        0, (a, b) -> a + b)"""
