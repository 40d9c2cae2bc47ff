"""Column -> Column text functions used by every stage.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM. Lengths and cuts count Unicode code points,
as Python's ``len`` and slicing do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a prompt: the code points that
# Python's str.strip() removes (U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000). Spark's trim
# only removes U+0020, so the set is spelled out.
WS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Transcript tags: a human turn needs the space after the colon, a bot turn not.
HUMAN_TAG = "<human>: "
BOT_TAG = "<bot>:"

# Instruction that asks the model for a follow-up question; the trailing space
# is part of it.
FOLLOW_UP_INSTRUCTION = "Write an insightful follow up question given the previous context: "

# Longest prompt sent to a model, in code points.
MAX_PROMPT_CHARS = 4096

# Code points below U+0020 except tab (U+0009) and LF (U+000A).
CONTROL_CHARS = r"[\x00-\x08\x0B-\x1F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def after_last_human(text: Column | str) -> Column:
    """Text after the last ``'<human>: '``; all of it when the tag is absent."""
    return F.substring_index(_col(text), HUMAN_TAG, -1)


def before_first_bot(text: Column | str) -> Column:
    """Text before the first ``'<bot>:'``; all of it when the tag is absent."""
    return F.substring_index(_col(text), BOT_TAG, 1)


def count_of(text: Column | str, tag: str) -> Column:
    """Non-overlapping occurrences of ``tag`` in the text, as a bigint."""
    c = _col(text)
    return ((F.length(c) - F.length(F.replace(c, F.lit(tag), F.lit("")))) / F.lit(len(tag))).cast("bigint")


def strip_whitespace(text: Column | str) -> Column:
    """Remove :data:`WS` code points from both ends; inner ones stay."""
    return F.btrim(_col(text), F.lit(WS))


def is_blank(text: Column | str) -> Column:
    """True for an empty or white-space-only string, null for null."""
    return strip_whitespace(text) == F.lit("")


def remove_control_chars(text: Column | str) -> Column:
    """Delete code points below U+0020 except LF and tab (CR goes, DEL stays)."""
    return F.regexp_replace(_col(text), CONTROL_CHARS, "")


def has_control_chars(text: Column | str) -> Column:
    return _col(text).rlike(CONTROL_CHARS)


def truncate_chars(text: Column | str, n: int = MAX_PROMPT_CHARS) -> Column:
    """The first ``n`` code points."""
    return F.substring(_col(text), 1, n)


def text_length(text: Column | str) -> Column:
    """Length in code points, as a bigint."""
    return F.length(_col(text)).cast("bigint")


def sanitize(text: Column | str, max_chars: int = MAX_PROMPT_CHARS) -> Column:
    """Cleaning step of the pair collector: controls out, then cap the length."""
    return truncate_chars(remove_control_chars(text), max_chars)


def transcript_prompt(text: Column | str) -> Column:
    """The prompt of a tagged transcript: its last human turn, up to the bot tag, stripped."""
    return strip_whitespace(before_first_bot(after_last_human(text)))


def follow_up_request(
    prompt: Column | str, response: Column | str, instruction: str = FOLLOW_UP_INSTRUCTION
) -> Column:
    """Instruction, prompt and response joined with no separators."""
    return F.concat(F.lit(instruction), _col(prompt), _col(response))


def second_turn_request(
    prompt: Column | str, response: Column | str, follow_up: Column | str, separator: str = ""
) -> Column:
    """Prompt, response and follow-up question joined by ``separator``."""
    sep = F.lit(separator)
    return F.concat(_col(prompt), sep, _col(response), sep, _col(follow_up))


# HTML removal rules, applied in order. Script and style elements and comments
# go with their content; runs of block tags become one LF; other tags go;
# then a few entities are decoded, &amp; last so that "&amp;lt;" gives "&lt;".
HTML_DROP = r"(?is)<script(?=[\s/>]).*?</script\s*>|<style(?=[\s/>]).*?</style\s*>|<!--.*?-->"
HTML_BLOCK = r"(?i)(?:</?(?:p|br|div|li|ul|ol|h[1-6]|tr|td|th|title|nav|article|footer)(?=[\s/>])[^<>]*>)++"
HTML_TAG = r"</?[A-Za-z][^<>]*>|<![^<>]*>"
HTML_ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", " "),
    ("&copy;", "©"),
    ("&middot;", "·"),
    ("&amp;", "&"),
]


def strip_html(text: Column | str) -> Column:
    """Remove HTML markup, keep the text, strip white space."""
    c = F.regexp_replace(_col(text), HTML_DROP, "")
    c = F.regexp_replace(c, HTML_BLOCK, "\n")
    c = F.regexp_replace(c, HTML_TAG, "")
    for entity, char in HTML_ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return strip_whitespace(c)


# Markdown removal rules, applied in order. (?d) makes LF the only line end.
# Underscore emphasis is left alone to spare identifiers such as snake_case.
MARKDOWN_RULES = [
    (r"(?md)^```[^\n]*\n?", ""),  # fence lines; the code stays
    (r"!?\[([^\]\n]*)\]\([^)\n]*\)", "$1"),  # links and images
    (r"(?md)^ {0,3}(?:#{1,6}|>|[-*+]) +", ""),  # headings, quotes, bullets
    (r"\*\*([^* \n](?:[^*\n]*[^* \n])?)\*\*", "$1"),  # bold
    (r"\*([^* \n](?:[^*\n]*[^* \n])?)\*", "$1"),  # italic
    (r"`([^`\n]+)`", "$1"),  # inline code
]


def strip_markdown(text: Column | str) -> Column:
    """Remove Markdown markup, keep the text, strip white space."""
    c = _col(text)
    for pattern, replacement in MARKDOWN_RULES:
        c = F.regexp_replace(c, pattern, replacement)
    return strip_whitespace(c)
