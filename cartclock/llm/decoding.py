"""Decode one layer of encoding from a text, mapping decoded characters back to their source offsets."""

import base64
import bisect
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import cache
from itertools import pairwise
from typing import Any, NamedTuple
from urllib.parse import unquote_plus

import zstandard

Span = tuple[int, int]

COMPRESSED = "compressed"

# One percent-encoded UTF-8 character. An adjacent plus sign decodes to a space, as in form data.
_URL_ESCAPE_PATTERN = (
    r"\+?(?:%[C-Fc-f][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){1,3}|%[0-9A-Fa-f]{2})\+?"
)
# Backslash escapes, character references, full-width forms and zero-width characters.
_UNICODE_ESCAPE_PATTERN = (
    r"""\\u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\x[0-9A-Fa-f]{2}|\\[\\/"']"""
    r"|&#[0-9]{1,7};|&#[Xx][0-9A-Fa-f]{1,6};|&(?:quot|apos|amp|equals|colon);"
    "|[\uff01-\uff5e\u200b-\u200d\u2060\ufeff]"
)
# Standard or URL-safe base64, either unwrapped or wrapped at 60 to 80 characters as in MIME and PEM files.
_BASE64_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_BASE64_LINE_PATTERN = rf"{_BASE64_CHAR_PATTERN}{{60,80}}\r?\n"
_BASE64_RUN_RE = re.compile(
    rf"(?<!{_BASE64_CHAR_PATTERN})(?:(?:{_BASE64_LINE_PATTERN})+{_BASE64_CHAR_PATTERN}+|{_BASE64_CHAR_PATTERN}{{16,}})={{0,2}}"
)
_MULTIBYTE_RE = re.compile("[^\x00-\x7f\udc80-\udcff]")

# Magic bytes of gzip, zlib, bzip2, xz and Zstandard streams.
_DEFLATE_MAGIC = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")
_BZIP2_MAGIC = b"BZh"
_XZ_MAGIC = b"\xfd7zXZ\x00"
_ZSTANDARD_MAGIC = b"\x28\xb5\x2f\xfd"
_MAX_DECODER_BYTES = 1 << 27
_DECODERS = {
    **dict.fromkeys(_DEFLATE_MAGIC, lambda: zlib.decompressobj(zlib.MAX_WBITS | 32)),
    _BZIP2_MAGIC: bz2.BZ2Decompressor,
    _XZ_MAGIC: lambda: lzma.LZMADecompressor(memlimit=_MAX_DECODER_BYTES),
    _ZSTANDARD_MAGIC: lambda: zstandard.ZstdDecompressor().decompressobj(),
}
_MAGIC_RE = re.compile(b"|".join(map(re.escape, _DECODERS)))
# Tiny input chunks limit each decompress call to one or two blocks of output and minimize data loss on errors.
_CHUNK_BYTES = 8
# Longer content is split into windows that overlap by this many non-space characters in every decoded layer.
_WINDOW_BYTES = 1 << 24
_WINDOW_OVERLAP = 1 << 18
# Longer than one line of wrapped base64, which is only recognized from the start of a line.
_LOOKBEHIND_LENGTH = 128

# A text that doesn't match this pattern has nothing to decode.
ENCODING_HINT = (
    f"{_URL_ESCAPE_PATTERN}|{_UNICODE_ESCAPE_PATTERN}|{_BASE64_CHAR_PATTERN}{{16}}"
)


class DecodedText(NamedTuple):
    """A decoded text, and a function that maps its spans back to spans of the encoded source.

    Bytes that are not valid UTF-8 appear in the text as lone surrogates.
    """

    encoding: str
    text: str
    locate: Callable[[int, int], Span]


class _CompressedStream(NamedTuple):
    """Concatenated compressed streams: their span in a text, the start offsets of intact ones, and their content."""

    span: Span
    intact: list[int]
    content: Iterable[bytes]


def iter_decodings(text: str, max_length: float) -> Iterator[DecodedText]:
    """Yield every single-layer decoding of ``text``. Decompression stops after ``max_length`` bytes, if finite.

    A long stream is decompressed lazily and yielded as overlapping windows.
    """
    intact_starts: list[int] = []
    for stream in _iter_compressed_streams(text, max_length):
        intact_starts += stream.intact
        for window in _iter_windows(stream.content, max_length):
            yield DecodedText(
                COMPRESSED, window, lambda start, end, span=stream.span: span
            )
    yield from _iter_text_decodings(text, intact_starts)


def fingerprint(text: str) -> bytes:
    """Return a SHA-256 digest for deduplicating decoded layers without storing their text."""
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()


def _iter_text_decodings(text: str, intact_starts: list[int]) -> Iterator[DecodedText]:
    # Compressed bytes can match escapes by chance. Mask the magic bytes so a corrupted copy isn't decompressed again.
    bounds = pairwise([-1, *sorted(set(intact_starts)), len(text)])
    masked_text = "\x00".join(text[magic_pos + 1 : end] for magic_pos, end in bounds)
    yield from _decode_escapes(
        "url",
        masked_text,
        _URL_ESCAPE_PATTERN,
        lambda escape: unquote_plus(escape, errors="surrogateescape"),
    )
    yield from _decode_escapes(
        "unicode", masked_text, _UNICODE_ESCAPE_PATTERN, _unescape
    )
    for match in _BASE64_RUN_RE.finditer(text):
        yield from _decode_base64(match)


def _bytes_to_text(data: bytes) -> str:
    return data.decode("utf-8", "surrogateescape")


def _text_to_bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogateescape")


def _unescape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] != "\\":
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    character = escape[1] if len(escape) == 2 else chr(int(escape[2:], 16))
    return (
        "\N{REPLACEMENT CHARACTER}"
        if unicodedata.category(character) == "Cs"
        else character
    )


def _replace(
    text: str, pattern: str, convert: Callable[[str], str]
) -> tuple[str, Callable[[int, int], Span]]:
    """Apply ``convert`` to each match, and return the new text and a function that maps its spans to source spans."""
    parts: list[str] = []
    output_starts: list[int] = []
    source_spans: list[tuple[int, int | None]] = []
    read_pos = write_pos = 0
    for index, segment in enumerate(re.split(f"({pattern})", text)):
        is_escape = index % 2 == 1
        parts.append(convert(segment) if is_escape else segment)
        output_starts.append(write_pos)
        source_spans.append((read_pos, read_pos + len(segment) if is_escape else None))
        read_pos = read_pos + len(segment)
        write_pos = write_pos + len(parts[-1])

    def get_source_span(position: int) -> Span:
        part_index = bisect.bisect_right(output_starts, position) - 1
        start, escape_end = source_spans[part_index]
        source_pos = start + position - output_starts[part_index]
        return (
            (source_pos, source_pos + 1) if escape_end is None else (start, escape_end)
        )

    return "".join(parts), lambda start, end: (
        get_source_span(start)[0],
        get_source_span(end - 1)[1],
    )


def _decode_escapes(
    encoding: str, text: str, pattern: str, convert: Callable[[str], str]
) -> Iterator[DecodedText]:
    decoded, locate = _replace(text, pattern, convert)
    if decoded and decoded != text:
        yield DecodedText(encoding, decoded, locate)


def _decode_base64(match: re.Match) -> Iterator[DecodedText]:
    """Decode a base64 match at all four alignments, since it may include a leading path or name.

    All four results are yielded even if they are mostly binary, because archives and databases also contain secrets.
    """
    encoded = "".join(match[0].split()).rstrip("=")
    for offset in range(4):
        decodable_end = len(encoded) - ((len(encoded) - offset) % 4 == 1)
        text = _bytes_to_text(
            base64.urlsafe_b64decode(encoded[offset:decodable_end] + "==")
        )
        yield DecodedText("base64", text, _make_base64_locator(match, offset, text))


def _make_base64_locator(
    match: re.Match, offset: int, text: str
) -> Callable[[int, int], Span]:
    _, locate_in_match = _replace(match[0], r"\r?\n", lambda _: "")
    extra_byte_positions = [
        char_match.start()
        for char_match in _MULTIBYTE_RE.finditer(text)
        for _ in _text_to_bytes(char_match[0])[1:]
    ]

    def locate(start: int, end: int) -> Span:
        start_byte, end_byte = (
            position + bisect.bisect_left(extra_byte_positions, position)
            for position in (start, end)
        )
        source_start, source_end = locate_in_match(
            offset + start_byte * 4 // 3, offset - (-end_byte * 4 // 3)
        )
        return match.start() + source_start, (
            match.end() if end == len(text) else match.start() + source_end
        )

    return locate


def _iter_compressed_streams(
    text: str, max_length: float
) -> Iterator[_CompressedStream]:
    """Yield the compressed streams found at any offset in a text."""
    data = _text_to_bytes(text)
    get_continuation_bytes = cache(lambda: _find_continuation_bytes(text))

    def to_char_offset(byte_offset: int) -> int:
        return byte_offset - bisect.bisect_left(get_continuation_bytes(), byte_offset)

    visited: set[int] = set()
    start = -1
    while magic_match := _MAGIC_RE.search(data, start + 1):
        start = magic_match.start()
        if start in visited:
            continue
        content, intact_by_start = bytearray(), {}
        for chunk, member_start, end, is_intact in _decompress_streams(
            data, start, max_length
        ):
            intact_by_start[member_start] = is_intact
            if len(content) < _WINDOW_BYTES:
                content += chunk
        if intact_by_start:
            visited.update(intact_by_start)
            intact_starts = [
                to_char_offset(member_start)
                for member_start, is_intact in intact_by_start.items()
                if is_intact
            ]
            # The first pass only finds the end of a long stream, so decompress its content again lazily.
            lazy_chunks = (
                chunk for chunk, *_ in _decompress_streams(data, start, max_length)
            )
            yield _CompressedStream(
                (to_char_offset(start), to_char_offset(end)),
                intact_starts,
                [content] if len(content) < _WINDOW_BYTES else lazy_chunks,
            )


def _iter_windows(chunks: Iterable[bytes], max_length: float) -> Iterator[str]:
    """Combine chunks into overlapping windows, each starting with the carryover from the previous window."""
    buffer = bytearray()
    flush_threshold = _WINDOW_BYTES
    for chunk in filter(None, chunks):
        if len(buffer) >= flush_threshold:
            yield (window := _bytes_to_text(buffer))
            buffer = bytearray(
                _text_to_bytes(_get_window_carryover(window, max_length))
            )
            flush_threshold = max(_WINDOW_BYTES, 2 * len(buffer))
        buffer += chunk
    if buffer:
        yield _bytes_to_text(buffer)


def _get_window_carryover(window: str, max_length: float) -> str:
    """Return the window suffix that covers each decoded layer's overlap and any stream that extends into it."""
    overlap_re = re.compile(f"(?: *+[^ ]){{0,{_WINDOW_OVERLAP}}}+")
    carryover_start, has_stream = len(window), False
    worklist, seen = [(window, ())], set()
    while worklist:
        text, locators = worklist.pop()
        start = overlap_start = len(text) - max(1, overlap_re.match(text[::-1]).end())
        intact_starts: list[int] = []
        for stream in _iter_compressed_streams(text, max_length):
            intact_starts += stream.intact
            if stream.span[1] > overlap_start:
                start = min(start, stream.span[0])
                has_stream = True
        for locate in locators:
            start = max(0, locate(start, start + 1)[0] - _LOOKBEHIND_LENGTH)
        carryover_start = min(carryover_start, start)
        for encoding, decoded, locate in _iter_text_decodings(text, intact_starts):
            reaches_overlap = (
                encoding != "base64" or locate(0, len(decoded))[1] > overlap_start
            )
            if reaches_overlap and (digest := fingerprint(decoded)) not in seen:
                seen.add(digest)
                worklist.append((decoded, (locate, *locators)))
    # Truncating very long runs of spaces stops them from accumulating, but would corrupt a compressed stream.
    return (
        window[carryover_start:]
        if has_stream
        else re.sub(
            "  +", lambda match: match[0][:_WINDOW_OVERLAP], window[carryover_start:]
        )
    )


def _find_continuation_bytes(text: str) -> list[int]:
    """Return the byte offsets of the UTF-8 continuation bytes in a text."""
    positions: list[int] = []
    for char_match in _MULTIBYTE_RE.finditer(text):
        lead_byte_pos = char_match.start() + len(positions)
        positions += range(
            lead_byte_pos + 1, lead_byte_pos + len(_text_to_bytes(char_match[0]))
        )
    return positions


def _decompress_streams(
    data: bytes, position: int, max_length: float
) -> Iterator[tuple[bytes, int, int, bool]]:
    """Decompress concatenated streams starting at ``position``, stopping at the first corrupt data.

    Yield each decompressed chunk with its stream's start offset, the current read offset and an end-of-stream flag.
    """
    with suppress(OSError, lzma.LZMAError, zlib.error, zstandard.ZstdError):
        while max_length > 0 and (
            decoder := _create_decoder_at(data, member_start := position)
        ):
            while max_length > 0 and position < len(data) and not decoder.eof:
                compressed = data[position : position + _CHUNK_BYTES]
                decompressed = decoder.decompress(compressed)
                position += len(compressed) - len(decoder.unused_data)
                max_length -= len(decompressed)
                yield decompressed, member_start, position, decoder.eof


def _create_decoder_at(data: bytes, position: int) -> Any | None:
    return next(
        (
            factory()
            for magic, factory in _DECODERS.items()
            if data.startswith(magic, position)
        ),
        None,
    )
