"""Translate catalogue regexes from the RE2 syntax used by pollers to JVM regex syntax."""

from __future__ import annotations

import re
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

# The JVM's names for the POSIX character classes.
_POSIX_NAMES = (
    "Alnum Alpha ASCII Blank Cntrl Digit Graph Lower Print Punct Space Upper XDigit"
)
_POSIX_CLASSES = {name.lower(): rf"\p{{{name}}}" for name in _POSIX_NAMES.split()} | {
    "word": r"\w"
}

_ESCAPE = r"\\Q.*?(?:\\E|\Z)|\\[pPx]\{[^}]*\}|\\."
_POSIX = r"\[:\^?\w+:\]"
_TOKEN = re.compile(
    rf"{_ESCAPE}|\[\^?+\]?+(?:{_ESCAPE}|{_POSIX}|[^\]])*+\]"
    r"|\(\?P?<\w+>|\(\?[a-zA-Z-]*[:)]?|\{\d+(?:,\d*)?\}|.",
    re.DOTALL,
)
_CHAR_CLASS_TOKEN = re.compile(rf"{_ESCAPE}|{_POSIX}|[\[\]&]", re.DOTALL)
_CAPTURING_GROUP = re.compile(r"\((?:\?P?<(\w+)>)?")
_GROUP_REFERENCE = re.compile(r"\$(?:\{(\w+)\}|(\d+|\w+))|\$?(.)", re.DOTALL)


def jvm_regex(regex: str, whole: bool = False) -> str:
    """Translate ``regex`` to its JVM equivalent. If ``whole`` is set, require a full match."""
    translated = "".join(_translate_tokens(regex))
    return rf"(?d)\A(?:{translated})\z" if whole else f"(?d){translated}"


def jvm_replacement(template: str, regex: str) -> str:
    """Translate ``template`` and its ``$1``, ``${1}`` and ``$name`` references to JVM syntax.

    A reference to a group that does not exist in ``regex`` expands to an empty string.
    """
    groups = filter(None, map(_CAPTURING_GROUP.fullmatch, _TOKEN.findall(regex)))
    group_numbers = {"0": 0}
    for number, group in enumerate(groups, 1):
        group_numbers |= {str(number): number, group[1]: number}

    def translate_match(match: re.Match) -> str:
        if match[3] is not None:
            return "\\" + match[3]
        number = group_numbers.get(match[1] or match[2])
        return "" if number is None else f"${number}"

    return _GROUP_REFERENCE.sub(translate_match, template)


def regex_fault(regex: str) -> str | None:
    """Return the error from translating ``regex`` or compiling it on the JVM, or None if valid."""
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(jvm_regex(regex))
    except (IllegalArgumentException, Py4JJavaError, ValueError) as error:
        return str(error).splitlines()[0]
    return None


def _translate_tokens(regex: str) -> Iterator[str]:
    multiline = False
    for token in _TOKEN.findall(regex):
        if _CAPTURING_GROUP.fullmatch(token):
            yield "("
        elif token.startswith("(?"):
            enabled_flags, _, disabled_flags = token.partition("-")
            if "U" in enabled_flags:
                raise ValueError("the flag U is not supported; write *? and +? instead")
            multiline = "m" in enabled_flags or (
                multiline and "m" not in disabled_flags
            )
            yield token.replace("i", "iu")
        elif token.startswith("[") and len(token) > 1:
            yield f"[{_CHAR_CLASS_TOKEN.sub(lambda match: _translate_class_token(match[0]), token[1:-1])}]"
        elif token == "$" and not multiline:
            yield r"\z"
        else:
            yield r"\{" if token == "{" else _translate_escape(token)


def _translate_class_token(token: str) -> str:
    if len(token) == 1:
        return "\\" + token
    if token.startswith("\\"):
        return _translate_escape(token)
    if not (jvm_class := _POSIX_CLASSES.get(token.strip("[:^]"))):
        raise ValueError(f"unknown character class {token}")
    return f"[^{jvm_class}]" if "^" in token else jvm_class


def _translate_escape(token: str) -> str:
    if unicode_class := re.fullmatch(r"\\([pP])\{(\^?)(\w+)\}", token):
        letter, negated, name = unicode_class.groups()
        return rf"\{letter.swapcase() if negated else letter}{{Is{name}}}"
    if token.startswith(r"\Q") and not token.endswith(r"\E"):
        return token + r"\E"
    return r"\x0B" if token == r"\v" else token
