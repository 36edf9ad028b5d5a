"""Row-level SQL fragments for CIGAR arithmetic over a read's columns."""

from readloom.functions.arrays import cumulative_sum

# CIGAR operations grouped by whether they consume the read, the reference or both.
ALIGNED_OPS = "M=X"
REFERENCE_OPS = "M=XDN"
READ_OPS = "M=XIS"

_LENGTH = "0*+[1-9][0-9]*+"
# Possessive quantifiers keep the regex engine from recursing on the thousands of operations in a long read.
_REGULAR = (
    rf"\A(?:{_LENGTH}H)?(?:{_LENGTH}S)?{_LENGTH}[M=X]"
    rf"(?:(?:{_LENGTH}[IDN])?{_LENGTH}[M=X])*+(?:{_LENGTH}S)?(?:{_LENGTH}H)?\z"
)

# Fast path: most short reads are a single match operation, so checking for that first avoids parsing.
IS_SINGLE_MATCH = "(cigar = concat(octet_length(seq), 'M'))"

# A CIGAR is regular if lengths are positive, clips occur only at the ends, and every gap is flanked by aligned bases.
IS_REGULAR = f"({IS_SINGLE_MATCH} AND seq != '' OR cigar RLIKE r'{_REGULAR}')"

LEADING_CLIPS = "regexp_extract(cigar, '^(?:[0-9]++[SH])*', 0)"
TRAILING_CLIPS = "regexp_extract(cigar, '[M=X]((?:[0-9]++[SH])*)$', 1)"


def total_length(ops: str, cigar: str = "cigar") -> str:
    """Return SQL for the total length of the given operations, or null if it overflows a long."""
    return f"""aggregate(regexp_extract_all({cigar}, '([0-9]++)[{ops}]', 1), 0L,
                         (total, digits) -> try_add(total, try_cast(digits AS BIGINT)))"""


REFERENCE_LENGTH = (
    f"if({IS_SINGLE_MATCH}, octet_length(seq), {total_length(REFERENCE_OPS)})"
)
READ_LENGTH = f"if({IS_SINGLE_MATCH}, octet_length(seq), {total_length(READ_OPS)})"


def leading_clip_length(ops: str = "SH") -> str:
    """Return SQL for the number of bases clipped on the left by the given operations."""
    return f"if({IS_SINGLE_MATCH}, 0, {total_length(ops, LEADING_CLIPS)})"


def trailing_clip_length(ops: str = "SH") -> str:
    """Return SQL for the number of bases clipped on the right by the given operations."""
    return f"if({IS_SINGLE_MATCH}, 0, {total_length(ops, TRAILING_CLIPS)})"


def aligned_length_before_gap() -> str:
    """Return SQL that counts aligned bases before the first insertion, deletion or skip, or all of them if ungapped."""
    return total_length(ALIGNED_OPS, "regexp_extract(cigar, '^[^IDN]*+', 0)")


def count_operations(ops: str) -> str:
    """Return SQL that counts the CIGAR operations of the given types."""
    return f"regexp_count(cigar, '[{ops}]')"


def with_single_indel(left_length: str, indel: str, right_length: str) -> str:
    """Return SQL that rewrites the CIGAR as one indel between two matches, preserving its clips."""
    return f"concat({LEADING_CLIPS}, {left_length}, 'M', {indel}, {right_length}, 'M', {TRAILING_CLIPS})"


_TOKENS = """transform(regexp_extract_all(cigar, '[0-9]++.', 0), token -> named_struct(
    'op', right(token, 1), 'op_length', try_cast(left(token, length(token) - 1) AS BIGINT)))"""


def _operations_with_intervals() -> str:
    """Return SQL that parses a regular CIGAR into operations with their read and reference intervals."""
    read_span, ref_span = (
        f"if(contains('{ops}', step.op), step.op_length, 0L)"
        for ops in (READ_OPS, REFERENCE_OPS)
    )
    ends = f"""zip_with(
        {cumulative_sum(f"transform(tokens, step -> {read_span})")},
        {cumulative_sum(f"transform(tokens, step -> {ref_span})")},
        (bases, places) -> named_struct('in_read', bases, 'on_reference', start_pos + places))"""
    return f"""transform(array({_TOKENS}), tokens -> zip_with(tokens, {ends}, (step, reached) -> named_struct(
        'op', step.op,
        'op_length', step.op_length,
        'read_offset', int(reached.in_read - {read_span}),
        'read_end', int(reached.in_read),
        'ref_start', reached.on_reference - {ref_span},
        'ref_end', reached.on_reference)))[0]"""


# Array of (op, op_length, read_offset, read_end, ref_start, ref_end) for a well-formed read.
OPERATIONS = f"""if({IS_SINGLE_MATCH},
    array(named_struct('op', 'M', 'op_length', end_pos - start_pos, 'read_offset', 0,
                       'read_end', octet_length(seq), 'ref_start', start_pos, 'ref_end', end_pos)),
    {_operations_with_intervals()})"""


def read_offsets_at(start: str, end: str) -> str:
    """Return SQL that maps two reference positions to a (``first``, ``last``) struct of offsets in a well-formed read.

    Each offset counts the read bases before that position. An insertion is anchored to the preceding position.
    Leading soft clips are always counted; trailing soft clips never are.
    """

    def consumed_before(pos: str) -> str:
        return f"""int(CASE
            WHEN contains('{ALIGNED_OPS}', step.op) THEN greatest(0, least({pos} - walk.place, step.op_length))
            WHEN step.op = 'I' AND walk.place <= {pos} THEN step.op_length
            WHEN step.op = 'S' AND walk.place = start_pos THEN step.op_length
            ELSE 0 END)"""

    offsets = f"""aggregate(
        {_TOKENS},
        named_struct('place', start_pos, 'first', 0, 'last', 0),
        (walk, step) -> named_struct(
            'place', walk.place + if(contains('{REFERENCE_OPS}', step.op), step.op_length, 0),
            'first', walk.first + {consumed_before(start)},
            'last', walk.last + {consumed_before(end)}),
        walk -> named_struct('first', walk.first, 'last', walk.last))"""
    first, last = (
        f"int(greatest(0, least({pos}, end_pos) - start_pos))" for pos in (start, end)
    )
    return f"if({IS_SINGLE_MATCH}, named_struct('first', {first}, 'last', {last}), {offsets})"
