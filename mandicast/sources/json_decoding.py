"""Strict JSON decoding built on Python's decoder, for input that the JVM does not parse reliably."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from io import StringIO
from typing import IO

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_LINE_BREAK = re.compile(r"[\r\n][ \t\r\n]*")
_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]|\\.)*+"?|[][{}]', re.DOTALL)
# A value that ends or fails to parse within this many characters of the buffer's end may be truncated.
_MAX_TOKEN_LENGTH = 16


class Number(str):
    """A JSON number stored as its original source text."""


class _StrictDecoder(json.JSONDecoder):
    def __init__(self) -> None:
        # int() rejects NaN and Infinity, which the decoder accepts by default.
        super().__init__(parse_float=Number, parse_int=Number, parse_constant=int)

    def __reduce__(self) -> tuple:
        """Recreate the decoder in each task, because its scanner can't be pickled."""
        return type(self), ()


_DECODER = _StrictDecoder()


def is_json(text: str) -> bool:
    """Return whether the text is exactly one JSON value."""
    return _try_decode(text) is not ...


def record_fields(text: str) -> tuple[bool, dict | None]:
    """Parse a record into ``(is_valid_json, fields)``, where ``fields`` is None unless the text is a JSON object.

    Nulls and strings are decoded; all other field values keep their source text.
    """
    if (value := _try_decode(text)) is ... or not text.lstrip().startswith("{"):
        return value is not ..., None
    if value is None or not {str, Number, type(None)}.issuperset(
        map(type, value.values())
    ):
        cursor, value = _Cursor(StringIO(text), len(text) + 1), {}
        for key in cursor.members():
            raw_text, decoded = cursor.value()
            value[key] = (
                decoded if isinstance(decoded, str) or raw_text == "null" else raw_text
            )
    if "\\" in text and _SURROGATE_ESCAPE.search(text):
        value = {
            _sanitize_surrogates(key): (
                _sanitize_surrogates(item) if type(item) is str else item
            )
            for key, item in value.items()
        }
    return True, value


def first_object(lines: Iterable[str]) -> dict | None:
    """Return the fields of the first line that is a JSON object, or None if there is none."""
    return next(
        (fields for _, fields in map(record_fields, lines) if fields is not None), None
    )


class Document:
    """Streaming reader for a single JSON document of any size.

    Records are the elements of a top-level array, falling back to the first array named in ``envelopes`` and then to
    the top-level value itself. An invalid document has no records. Small documents are decoded only once.
    """

    def __init__(
        self,
        open_text: Callable[[], IO[str]],
        envelopes: tuple[str, ...],
        block_size: int,
    ) -> None:
        self._open_text = open_text
        self._envelopes = envelopes
        self._block_size = block_size
        self._arrays = {}
        self._held = []
        size = 0
        count = 0
        try:
            for count, element in enumerate(self._elements(), 1):
                size += len(element[1])
                if size <= block_size:
                    self._held.append(element)
            self.is_valid = True
        except ValueError:
            self.is_valid, self._arrays = False, {}
        self._is_held = size <= block_size
        self._source = next(
            filter(None, map(self._arrays.get, (None, *envelopes))), None
        )
        self.array_length = count if None in self._arrays else None
        self.is_envelope = self._source is not None and self.array_length is None

    def records(self) -> Iterator[str]:
        """Yield the source text of each record as a single line."""
        if self._source:
            elements = self._held if self._is_held else self._elements()
            yield from (
                remove_line_breaks(text)
                for array_id, text in elements
                if array_id == self._source
            )
        elif self.is_valid:
            with self._open_text() as stream:
                yield remove_line_breaks(stream.read())

    def _elements(self) -> Iterator[tuple[int, str]]:
        """Yield ``(array_id, text)`` for each element of every candidate record array.

        For duplicate keys, only the last value is tracked in ``_arrays``.
        """
        with self._open_text() as stream:
            cursor = _Cursor(stream, self._block_size)
            keys = (
                cursor.members() if self._envelopes and cursor.peek() == "{" else [None]
            )
            for array_id, key in enumerate(keys, 1):
                self._arrays.pop(key, None)
                if key in (None, *self._envelopes) and cursor.peek() == "[":
                    self._arrays[key] = array_id
                    yield from (
                        (array_id, cursor.value()[0]) for _ in cursor.entries("[", "]")
                    )
                else:
                    cursor.value()
            cursor.take("")


class _Cursor:
    """Buffered cursor that parses the outer structure of a JSON stream and delegates each value to the decoder."""

    def __init__(self, stream: IO[str], block_size: int) -> None:
        self._stream = stream
        self._block_size = block_size
        self._text = ""
        self._at = 0

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        while True:
            self._at = _WHITESPACE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_on():
                return self._text[self._at : self._at + 1]

    def take(self, *allowed: str) -> str:
        if (character := self.peek()) not in allowed:
            raise ValueError(f"expected one of {allowed}")
        self._at += len(character)
        return character

    def entries(self, opening: str, closing: str) -> Iterator[None]:
        """Yield before each entry of an array or object. The caller must consume the entry."""
        self.take(opening)
        separator = self.take(closing) if self.peek() == closing else ","
        while separator == ",":
            yield
            separator = self.take(",", closing)

    def members(self) -> Iterator[str]:
        """Yield each key of an object, leaving the cursor before its value."""
        for _ in self.entries("{", "}"):
            if self.peek() != '"':
                raise ValueError("expected a name")
            _, key = self.value()
            self.take(":")
            yield key

    def value(self) -> tuple[str, object]:
        """Consume the next JSON value and return its source text and decoded form."""
        self.peek()
        while True:
            try:
                value, end = _decode_at(self._text, self._at)
            except json.JSONDecodeError as error:
                maybe_truncated = error.pos + _MAX_TOKEN_LENGTH > len(
                    self._text
                ) or error.msg.startswith("Unterminated")
                if maybe_truncated and self._read_on():
                    continue
                raise
            if end + _MAX_TOKEN_LENGTH <= len(self._text) or not self._read_on():
                raw_text, self._at = self._text[self._at : end], end
                return raw_text, value

    def _read_on(self) -> bool:
        if chunk := self._stream.read(
            max(self._block_size, len(self._text) - self._at)
        ):
            self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)


def _try_decode(text: str) -> object:
    """Decode the text as a single JSON value, or return the sentinel ``...`` if it is invalid."""
    with suppress(ValueError):
        value, end = _decode_at(text, _WHITESPACE.match(text).end())
        if _WHITESPACE.match(text, end).end() == len(text):
            return value
    return ...


def _decode_at(text: str, start: int) -> tuple[object, int]:
    """Decode the value at ``start`` and return it with its end offset.

    A value nested beyond the recursion limit is validated iteratively and returned as None.
    """
    with suppress(RecursionError):
        return _DECODER.raw_decode(text, start)
    stack, offset = [[]], start
    for bracket in (
        token
        for token in _STRING_OR_BRACKET.finditer(text, start)
        if token[0] in "[]{}"
    ):
        stack[-1].append(text[offset : bracket.start()])
        offset = bracket.end()
        if bracket[0] in "[{":
            stack.append([bracket[0]])
            continue
        _DECODER.decode("".join(stack.pop()) + bracket[0])
        stack[-1].append("[]")
        if len(stack) == 1:
            return None, offset
    raise json.JSONDecodeError("Unterminated value", text, len(text))


def remove_line_breaks(text: str) -> str:
    """Remove line breaks and indentation. This is safe because valid JSON has line breaks only between tokens."""
    return _LINE_BREAK.sub("", text) if "\n" in text or "\r" in text else text


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 can't encode."""
    return text.encode(errors="replace").decode()
