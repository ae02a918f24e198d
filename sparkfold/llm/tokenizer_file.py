"""A byte-level BPE tokenizer file read by the tokenizers library, asked once per distinct
pre-token."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
from tokenizers import Tokenizer

from sparkfold.llm.text import Memo, blocks, pretokens


class PieceTokenizer:
    """Pre-tokens of texts, and what ``keep`` makes of each one's token ids.

    Special tokens inside a text are pieces of their own, as the library cuts them out
    before it splits the rest.
    """

    def __init__(self, path: str, keep: Callable[[list[int]], object]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(token.content)
                   for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(special) + ")") if special else None
        # Whether a token begins with a blank, which the byte alphabet writes as this letter.
        self.after_blank = np.array([(self.tokenizer.id_to_token(number) or "").startswith("\u0120")
                                     for number in range(self.tokenizer.get_vocab_size())])
        self.memo = Memo(lambda pieces: list(map(keep, self._encode(pieces))), limit=130_000_000)

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        """Token ids of each piece. Blanks with letters after them are encoded as one text,
        which the library cuts at the blanks again; that saves a call for each."""
        ids: list[list[int]] = [[]] * len(pieces)
        plain = [i for i, piece in enumerate(pieces) if piece[0] == " " and piece[1:].isalpha()]
        joined = "".join([pieces[i] for i in plain])
        if self.special and self.special.search(joined):
            plain, joined = [], ""
        if plain:
            together = self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids
            cuts = [*np.flatnonzero(self.after_blank[together]).tolist(), len(together)]
            for i, begin, end in zip(plain, cuts, cuts[1:]):
                ids[i] = together[begin:end]
        others = sorted(set(range(len(pieces))).difference(plain))
        encoded = self.tokenizer.encode_batch_fast([pieces[i] for i in others],
                                                   add_special_tokens=False)
        for i, one in zip(others, encoded):
            ids[i] = one.ids
        return ids

    def _around_special(self, text: str) -> list[str]:
        """Pieces of a text that holds special tokens."""
        parts = self.special.split(text)
        return [piece for i, part in enumerate(parts)
                for piece in ([part] if i % 2 else pretokens([part])[0])]

    def pieces(self, texts: list[str]) -> Iterator[tuple[list[str], list]]:
        """The pieces of each text, and what ``keep`` made of them."""
        for part in blocks(texts):
            found, offsets = pretokens(texts[part])
            kept = self.memo.lookup(found)
            for text, begin, end in zip(texts[part], offsets, offsets[1:]):
                if self.special and self.special.search(text):
                    pieces = self._around_special(text)
                    yield pieces, self.memo.lookup(pieces)
                else:
                    yield found[begin:end], kept[begin:end]
