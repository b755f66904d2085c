"""Find license notices in texts by how well known notices help to compress them.

Each notice has clues, its longest words. Wherever a text has a clue, a block as long as the notice
is cut out around it and compressed with zstandard, alone and with the notice as a raw dictionary;
the notices are ranked by what they save. They are then compared word by word in this order, and the
first whose wording differs little enough, and in no name or version, is reported. The search goes on
behind it. Case, punctuation and line breaks do not matter.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

#: Share of a notice's words that may be missing or replaced; short notices must match in full.
DIFFERENT_WORDS = 0.05
#: Words that a text may add on either side of a clue ("under the terms of the"), and one more for so many words of the notice.
ADDED_WORDS = 5
ADDED_WORDS_PER = 8

WORD = re.compile(r"[^\W_]+(?:(?:-|(?<=\d)\.(?=\d))[^\W_]+)*")
SENTENCE_END = re.compile(r"[.!?]\s")

#: Notices by SPDX identifier.
NOTICES: tuple[tuple[str, str], ...] = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
        "is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
)


@dataclass(frozen=True)
class Notice:
    """``tied`` has the words that must follow the one before at once, as they are parts of a name or version."""

    license: str
    words: list[str]
    tied: list[int]
    compressor: ZstdCompressor

    @classmethod
    def of(cls, license: str, text: str) -> Notice:
        found = list(WORD.finditer(text))
        tied = [
            k for k, (a, b) in enumerate(zip(found, found[1:]), 1)
            if b[0][0].isdigit() or a[0][0].isupper() and b[0][0].isupper() and not SENTENCE_END.search(text, a.end(), b.start())
        ]
        words = [m[0].lower() for m in found]
        known = ZstdCompressionDict(" ".join(words).encode(), dict_type=DICT_TYPE_RAWCONTENT)
        return cls(license, words, tied, ZstdCompressor(dict_data=known))

    @property
    def may_differ(self) -> int:
        return int(DIFFERENT_WORDS * len(self.words))

    @property
    def clues(self) -> list[str]:
        """One word more than may differ, so that every block that fits has one of them."""
        return sorted(set(self.words), key=lambda w: (-len(w), w))[: self.may_differ + 1]


class Scanner:
    """Notices with their compressors; made once for each task."""

    def __init__(self, notices: tuple[tuple[str, str], ...]) -> None:
        self.alone = ZstdCompressor()
        known = [Notice.of(*n) for n in notices]
        clues = {clue for n in known for clue in n.clues}
        self.places: dict[str, list[tuple[Notice, int]]] = defaultdict(list)
        for notice in known:
            for k, word in enumerate(notice.words):
                if word in clues:
                    self.places[word].append((notice, k))

    def _reduction(self, notice: Notice, block: list[str]) -> float:
        data = " ".join(block).encode()
        return 1 - len(notice.compressor.compress(data)) / len(self.alone.compress(data))

    def notices_in(self, text: str) -> Iterator[tuple[str, int, int, float, int]]:
        """License, start, length, reduction and differing words of each notice."""
        lowered = text.lower()
        if not any(clue in lowered for clue in self.places):
            return
        starts = array("q", (m.start() for m in WORD.finditer(text)))
        written = WORD.findall(text)
        words = [w.lower() for w in written]

        def ends_between(a: int, b: int) -> bool:
            return b > a + 1 and SENTENCE_END.search(text, starts[a], starts[b]) is not None

        def compared(notice: Notice, k: int, at: int) -> tuple[int, int, int] | None:
            """First and last word of the notice whose word ``k`` stands at ``at``, and how many words differ."""
            n, added = len(notice.words), ADDED_WORDS + len(notice.words) // ADDED_WORDS_PER
            low, high = max(free, at - k - added), at + n - k + added
            if len(set(notice.words).difference(words[low:high])) > notice.may_differ:
                return None
            before = SequenceMatcher(None, notice.words[:k], words[low:at], autojunk=False).get_matching_blocks()
            after = SequenceMatcher(None, notice.words[k + 1 :], words[at + 1 : high], autojunk=False).get_matching_blocks()
            place = {m.a + i: low + m.b + i for m in before for i in range(m.size)} | {k: at}
            place |= {k + 1 + m.a + i: at + 1 + m.b + i for m in after for i in range(m.size)}
            different = n - len(place)
            if different > notice.may_differ or any(t not in place or place.get(t - 1) != place[t] - 1 for t in notice.tied):
                return None
            found = sorted(place.values())
            if not notice.may_differ and any(ends_between(a, b) for a, b in zip(found, found[1:])):
                return None
            return found[0], found[-1], different

        free = 0  # the first word behind the last notice found
        for at, word in enumerate(words):
            if at < free or word not in self.places:
                continue
            ranked = []
            for notice, k in self.places[word]:
                if fit := compared(notice, k, at):
                    block = words[max(free, at - k) : at - k + len(notice.words)]
                    ranked.append((self._reduction(notice, block), len(notice.words), notice.license, fit))
            if ranked:
                reduction, _, name, (first, last, different) = max(ranked)
                yield name, starts[first], starts[last] + len(written[last]) - starts[first], reduction, different
                free = last + 1


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """One row per notice found: ``doc_id, license, start, length, reduction, different_words``.

    ``start`` and ``length`` give the notice in code points of the text. Null, empty and wordless
    texts have no notices; repeated rows give repeated results.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(notices)
        for batch in batches:
            rows = [(i, *found) for i, text in zip(batch["doc_id"], batch["text"], strict=True) for found in scanner.notices_in(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "start", "length", "reduction", "different_words"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(scan, f"doc_id {kind}, license string, start long, length long, reduction double, different_words long")
