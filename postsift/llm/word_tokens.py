"""Exact whole-text tokenization that calls the tokenizers library once per distinct word.

Both vocabularies used here split a text by a pattern before merging, and no match of that
pattern runs from a non-blank into a following blank. Every such place is therefore a token
boundary whatever stands around it, so a text's ids are the ids of its words one after another.
Within a word, the step from Latin letters to ASCII punctuation other than an apostrophe is a
boundary for the same reason. Words repeat far more than texts do, so most lookups end in a
dictionary. Plain ASCII letters stay one unchanged piece up to the merges, so the vocabulary's
merge step alone gives their ids, in a third of the time.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

from tokenizers import Tokenizer

#: Letters of Latin-1 (none of its other signs), then ASCII punctuation without the apostrophe.
PLAIN_WORD = re.compile(r"(\s*[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: What an added token would have to match to lie within such a word.
WITHIN_PLAIN_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]*[!-&(-/:-@\[-`{-~]*")
#: A run of blanks with the word after it; blanks at the end of a text stand alone.
BLANKS_AND_WORD = re.compile(r"\s*\S+|\s+")
#: Python counts these as blanks, the tokenizers' patterns do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Entries kept before a worker starts afresh, which bounds its memory.
MOST_WORDS = 600_000


class _Ids(dict):
    """What the library makes of a piece, computed when first asked for."""

    def __init__(self, tokenizer: Tokenizer, value: Callable):
        self.tokenizer, self.value, self.merge = tokenizer, value, tokenizer.model.tokenize
        added = tokenizer.get_added_tokens_decoder().values()
        self.parts_words = not any(WITHIN_PLAIN_WORD.fullmatch(t.content) for t in added)

    def __missing__(self, piece: str):
        if len(self) >= MOST_WORDS:
            self.clear()
        if self.parts_words and piece.isascii() and piece.isalpha():
            found = self.value([token.id for token in self.merge(piece)])
        else:
            found = self.value(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        self[piece] = found
        return found


class _Words(dict):
    def __init__(self, pieces: _Ids, folds_case: bool):
        self.pieces, self.folds_case = pieces, folds_case

    def __missing__(self, word: str):
        if len(self) >= MOST_WORDS:
            self.clear()
        plain = PLAIN_WORD.fullmatch(word) if self.pieces.parts_words else None
        if plain is None:
            found = self.pieces[word]
        else:
            letters, marks = plain.groups()
            found = self.pieces[letters.lower() if self.folds_case else letters]
            if marks:
                found = found + self.pieces[marks]
        self[word] = found
        return found


class WordTokens:
    """Token ids (little-endian bytes) or token counts of whole texts.

    ``keeps_blanks`` is true for the byte-level vocabulary, whose tokens hold the blanks before
    a word. The other kind drops blanks and folds case.
    """

    def __init__(self, path: str, keeps_blanks: bool, count_only: bool = False, width: int = 4):
        self.tokenizer = Tokenizer.from_file(path)
        code = {2: "H", 4: "I"}[width]
        value = len if count_only else lambda ids: array(code, ids).tobytes()
        self.split = BLANKS_AND_WORD.findall if keeps_blanks else str.split
        self.whole = value
        self.words = _Words(_Ids(self.tokenizer, value), folds_case=not keeps_blanks)

    def parts(self, text: str) -> tuple[list[str], list]:
        """The text's words with what the library makes of each; one part where words don't part it."""
        if SEPARATORS.search(text):
            return [text], [self.whole(self.tokenizer.encode(text, add_special_tokens=False).ids)]
        words = self.split(text)
        return words, list(map(self.words.__getitem__, words))

    def ids(self, text: str | None) -> bytes:
        return b"".join(self.parts(text)[1]) if text else b""

    def count(self, text: str | None) -> int:
        return sum(self.parts(text)[1]) if text else 0


_LOADED: dict[tuple, WordTokens] = {}


def loaded(path: str, **how) -> WordTokens:
    """One instance for each Python worker, so that words met by earlier tasks stay known."""
    key = (path, *sorted(how.items()))
    if key not in _LOADED:
        _LOADED[key] = WordTokens(path, **how)
    return _LOADED[key]
