"""Token ids of texts by a public tokenizer, computed once per distinct word."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words learned per Python worker before the older half of its memory is forgotten.
KNOWN_WORDS = 300_000
# New words that are encoded as one text, and texts that are encoded at once.
JOINED = 256
ENCODED = 32
# Letters before this one are whole characters in every version of Unicode.
AFTER_LATIN = "\u0250"
WORD = re.compile(rb"([a-z\x80-\xff]+)([!-&(-/:-@\[-`{-~]*)")


class WordTokenizer:
    """Ids of whole texts for a vocabulary that splits at white space and drops it.

    Such a tokenizer treats every word alone, so a text's ids are its words' ids in a row.
    Ids are given as little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        # The same merges without the search for words, for words in lower case that are found already.
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        rules["normalizer"] = None
        rules["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [
            {"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
        self.merges = Tokenizer.from_str(json.dumps(rules))
        self.merges.model._resize_cache(0)
        # Words used since the last forgetting, and those used before it.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        vocabulary = self.full.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True

    def _encode(self, texts: list[str], plain: bool = False) -> list[np.ndarray]:
        encoder = self.merges if plain else self.full
        # The tokenizer's results take many times the room of the ids, so only a few are held at once.
        return [np.array(e.ids, "<u4") for at in range(0, len(texts), ENCODED)
                for e in encoder.encode_batch_fast(texts[at:at + ENCODED], add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Learn new words.  Words of letters are encoded many at a time and cut where a word ends;
        punctuation after a word is a token run of its own."""
        latin, letters, other, followed = set(), set(), [], []
        for w in words:
            if w.isalpha() and w.islower():  # ASCII letters alone
                latin.add(w)
                continue
            m = WORD.fullmatch(w)
            core, tail = m.groups() if m else (w, b"")
            if not core.isascii():
                low = core.decode().lower()
                if not low.isalpha():
                    other.append(w)
                    continue
                (latin if low.encode() == core and max(low) < AFTER_LATIN else letters).add(core)
            elif m:
                latin.add(core)
            else:
                other.append(w)
                continue
            if tail:
                followed.append((w, core, tail))
        for cores in (latin, letters):
            # Other letters are encoded again, since one may be split and then joined with its punctuation.
            new = [w for w in cores if cores is letters or w not in self.known]
            groups = [new[i:i + JOINED] for i in range(0, len(new), JOINED)]
            for group, ids in zip(groups, self._encode([b" ".join(g).decode() for g in groups], plain=cores is latin)):
                cuts = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
                if len(cuts) == len(group):
                    data = ids.tobytes()
                    self.known.update(zip(group, [data[at:end] for at, end in zip([0, *cuts], cuts)]))
                else:  # a letter that the tokenizer treats as several words
                    split = set(group)
                    other += group
                    other += [w for w, core, _ in followed if core in split]
        tails = list({tail for _, _, tail in followed})
        tail_ids = {t: i.tobytes() for t, i in zip(tails, self._encode([t.decode() for t in tails]))}
        self.known.update((w, self.known.get(core, b"") + tail_ids[tail]) for w, core, tail in followed)
        self.known.update((w, i.tobytes()) for w, i in zip(other, self._encode([w.decode() for w in other])))

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        column = pa.array([t or "" for t in texts], pa.large_string())
        # Special tokens are written <|...|> in lower case, so such texts keep their case.
        column = pc.if_else(pc.match_substring(column, "<|"), column, pc.ascii_lower(column))
        split = pc.ascii_split_whitespace(column)
        coded = split.values.dictionary_encode()
        words = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS:
            self.older, self.known = self.known, {}
        new = set(words).difference(self.known)
        again = new.intersection(self.older)
        self.known.update((w, self.older[w]) for w in again)
        new -= again
        if new:
            self._learn(list(new))
        found = list(map(self.known.__getitem__, words))
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        # Each word's ids are copied from where they stand among those of the distinct words.
        index = coded.indices.to_numpy()
        counts = lengths[index]
        ends = np.concatenate([[0], counts.cumsum()])
        places = np.repeat((lengths.cumsum() - lengths)[index] - ends[:-1], counts) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(found), "<u4")[places]
        cuts = ends[split.offsets.to_numpy()].tolist()
        return [ids[at:end].tobytes() for at, end in zip(cuts, cuts[1:])]


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer in ``path``, loaded once per Python process.  A relative path is looked up
    in the folder that the environment variable TOKENIZER_DIR names."""
    import tokenizers

    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
    # Code that is shipped with a task has globals of its own, so what outlives the task is
    # kept in the installed module.
    loaded = tokenizers.__dict__.setdefault("_loaded_by_path", {})
    if path not in loaded:
        loaded[path] = WordTokenizer(path)
    return loaded[path]
