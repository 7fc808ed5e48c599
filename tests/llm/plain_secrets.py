"""Reference secret scanner that processes one token at a time and runs full Viterbi decoding on every line."""

import re
from bisect import bisect_right
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from cellmill.llm.crf import BEGIN, INSIDE, OUTSIDE
from cellmill.llm.texts import TextBuffer

# Secret kind: (pattern, capture group to check, minimum length of that group)
BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
TOKEN_PATTERN = rb"""[\w+/\x80-\xFF-]+|["'`:@,;<>()\[\]{}]+|[!#$%&*.=?\\^|~]+"""
CHAR_CLASS_PATTERNS = (rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[_+/-]", rb"[\x80-\xFF]")
LENGTHS = [2, 4, 8, 12, 16, 20, 28]
CHANGES = [1, 2, 3, 5, 7, 9, 13]


def reference_scan(text, tagger):
    """Return the (kind, start, stop) of every secret in the text."""
    rule_spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    data = text.encode()
    tokens = list(re.finditer(TOKEN_PATTERN, data))
    byte_spans = []
    flag_patterns = {4: "[=:]", 2: "[\"']", 1: "[\n\r]"}
    file_flags = sum(
        bit
        for bit, regex in flag_patterns.items()
        if 10 * len(re.findall(regex, text)) > len(tokens)
    )
    for _, line_tokens in groupby(
        tokens, lambda token: data.rfind(b"\n", 0, token.start())
    ):
        line = list(line_tokens)
        tags = viterbi(line_features(data, line, file_flags), tagger)
        for token, (prev_tag, tag) in zip(line, pairwise([OUTSIDE, *tags])):
            if tag == BEGIN or (tag == INSIDE and prev_tag == OUTSIDE):
                byte_spans.append(list(token.span()))
            elif tag == INSIDE:
                byte_spans[-1][1] = token.end()
    char_spans = [
        [len(data[:offset].decode()) for offset in span] for span in byte_spans
    ]
    tagged_spans = [
        ("tagged", a, b)
        for a, b in char_spans
        if not any(low <= a and b <= high for _, low, high in rule_spans)
    ]
    return sorted(rule_spans + tagged_spans, key=lambda span: span[1])


def char_class_mask(characters):
    return sum(
        1 << bit
        for bit, pattern in enumerate(CHAR_CLASS_PATTERNS)
        if re.search(pattern, characters)
    )


def line_features(data, line, file_flags):
    suffixes = TextBuffer.of(
        pa.array([re.sub(rb".*[_-](?=.)", b"", token[0]).lower() for token in line])
    )
    word_hashes = dict(enumerate((suffixes.hashes(suffixes.words()) >> 48).tolist()))
    shapes = {
        i: char_class_mask(token[0]) << 3 | bisect_right(LENGTHS, len(token[0]))
        for i, token in enumerate(line)
    }
    adjacent_to_prev = {
        i for i in range(1, len(line)) if line[i - 1].end() == line[i].start()
    }
    runs = pairwise(i for i in range(len(line) + 1) if i not in adjacent_to_prev)
    for first, end in runs:
        run_start = line[first].start()
        run_shape = char_class_mask(
            data[run_start : line[end - 1].end()]
        ) << 3 | bisect_right(CHANGES, end - first)
        for i, token in enumerate(line[first:end], first):
            length_bin = shapes[i] & 7
            class_change_bin = bisect_right(
                CHANGES,
                len(list(groupby(char_class_mask(bytes([byte])) for byte in token[0])))
                - 1,
            )
            delimiter_offsets = [
                pos
                for pos in range(run_start, token.end())
                if data[pos] in b"\"':=@,;<>()"
            ]
            yield [
                shapes[i] << 3 | class_change_bin,
                length_bin << 3 | class_change_bin,
                char_class_mask(token[0]) << 1 | (i in adjacent_to_prev),
                (shapes.get(i - 1, -1) + 1) << 1 | (i in adjacent_to_prev),
                (shapes.get(i + 1, -1) + 1) << 1 | (i + 1 in adjacent_to_prev),
                file_flags << 3 | length_bin,
                *(word_hashes.get(i + offset, 0) for offset in range(-3, 2)),
                run_shape,
                *(word_hashes.get(first + offset, 0) for offset in (-2, 0, 1)),
                (
                    data[delimiter_offsets[-1]] << 1
                    | (delimiter_offsets[-1] >= token.start())
                    if delimiter_offsets
                    else 0
                ),
            ]


def viterbi(features, tagger):
    scores = np.array([0, -np.inf, -np.inf])
    backpointers = []
    for values in features:
        path_scores = scores[:, None] + tagger.transitions
        backpointers.append(path_scores.argmax(axis=0))
        scores = path_scores.max(axis=0) + tagger.weights[
            (np.arange(len(values)) << 16) + values
        ].sum(axis=0)
    tags = [(scores + tagger.transitions[:, OUTSIDE]).argmax()]
    for best_prev_tags in reversed(backpointers[1:]):
        tags.append(best_prev_tags[tags[-1]])
    return tags[::-1]
