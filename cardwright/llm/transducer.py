"""A byte-level BPE tokenizer implemented as a deterministic transducer whose transitions output token counts.

The tokenizer splits text into pre-tokens (words, numbers, punctuation, whitespace) and merges the bytes of each
pre-token. Both steps need only bounded lookahead (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023), so a state only stores the short suffix whose tokens are not final yet. The full transducer is far too
large to enumerate, so each transition is compiled lazily from the merge rules on first use.
"""

from __future__ import annotations

import json
import math
import re
from itertools import accumulate, pairwise
from os.path import commonprefix
from pathlib import Path

from tokenizers.pre_tokenizers import ByteLevel

from cardwright.errors import CardwrightError

CLOSED, LETTER, NUMBER, OTHER, SPACE = KINDS = range(5)
# Suffixes that the byte-level split pattern treats as separate pre-tokens.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# A pre-token always ends between a printable ASCII character and a space, regardless of the preceding text.
SAFE_PREFIX_PATTERN = re.compile(r"(.*[!-~](?= ))?", re.DOTALL)
# To bound memory use, a worker clears its transition table after compiling this many transitions.
MAX_TRANSITIONS = 1_000_000
MAX_CACHED_SPLITS = 100_000
MAX_CACHED_CYCLES = 500_000
MAX_CYCLE_LENGTH = 32

# (kind of the current pre-token, its bytes not yet emitted, lookahead characters not yet assigned to a pre-token)
State = tuple[int, str, str]
START_STATE: State = (CLOSED, "", "")
BETWEEN_WORDS_STATE: State = (SPACE, "", " ")


def read_bpe_rules(path: str) -> tuple[list[tuple[str, str]], list[str]]:
    """Read the merge rules, in rank order, and the special tokens from a ``tokenizers`` JSON file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    special_tokens = config["added_tokens"]
    unsupported_options = [
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in special_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_options):
        raise CardwrightError(f"{path} is not a plain byte-level BPE tokenizer")
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    return merges, [token["content"] for token in special_tokens]


def state_number(state: State) -> int:
    """Return an ID that is unique among the states possible at a given text position. The start state is 0."""
    kind, pending, lookahead = state
    return (len(pending) * max(map(len, CONTRACTIONS)) + len(lookahead)) * len(
        KINDS
    ) + kind


class CountingTransducer:
    """Counts the tokens in text that contains no special tokens."""

    def __init__(self, merges: list[tuple[str, str]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._token_prefixes = {
            "",
            *(
                token[:end]
                for token in map("".join, merges)
                for end in range(len(token))
            ),
        }
        self._splitter = ByteLevel(add_prefix_space=False)
        self._alphabet: dict[str, tuple[int, str]] = {}
        self._splits: dict[str, tuple[int, ...]] = {}
        # Transition table: each row maps a character to (next row, token count), and "" to the row's own state.
        self._rows: dict[State, dict] = {}
        self._compiled = 0
        self._cycles: dict[str, int] = {}

    def state_map(
        self, before: str, chunk: str, is_last: bool
    ) -> list[tuple[int, tuple[int, int]]]:
        """Map each possible entry state after ``before`` to the chunk's exit state and token count.

        Runs from all entry states advance in lockstep until they converge, so the remainder is scanned only once.
        """
        runs = {entry: (entry, 0) for entry in self._states_after(before)}
        offset = 0
        while offset < len(chunk) and len({state for state, _ in runs.values()}) > 1:
            runs = {
                entry: self.run(state, chunk[offset], count)
                for entry, (state, count) in runs.items()
            }
            offset += 1
        tail_runs = {
            state: self.run(state, chunk[offset:])
            for state in {state for state, _ in runs.values()}
        }
        if is_last:
            tail_runs = {
                mid: (START_STATE, count + self.finish(state))
                for mid, (state, count) in tail_runs.items()
            }
        return sorted(
            (
                state_number(entry),
                (state_number(tail_runs[mid][0]), count + tail_runs[mid][1]),
            )
            for entry, (mid, count) in runs.items()
        )

    def run(self, state: State, text: str, count: int = 0) -> tuple[State, int]:
        """Consume ``text`` and return the new state and ``count`` plus the number of tokens emitted.

        Most words, with their trailing space, start and end in the same state. These cycles are cached.
        """
        *words, tail = text.split(" ")
        for word in words:
            emitted = self._cycles.get(word) if state == BETWEEN_WORDS_STATE else None
            if emitted is None:
                prev_state, (state, emitted) = state, self._walk(state, f"{word} ")
                can_cache = (
                    len(word) < MAX_CYCLE_LENGTH
                    and len(self._cycles) < MAX_CACHED_CYCLES
                )
                if prev_state == state == BETWEEN_WORDS_STATE and can_cache:
                    self._cycles[word] = emitted
            count += emitted
        state, emitted = self._walk(state, tail)
        return state, count + emitted

    def finish(self, state: State) -> int:
        """Return the number of tokens emitted by flushing ``state`` at the end of the input."""
        kind, pending, lookahead = state
        if kind == SPACE:
            return self._count(pending + self._spell(lookahead))
        return (
            self._count(pending)
            + self._count(self._spell(lookahead[:1]))
            + self._count(self._spell(lookahead[1:]))
        )

    def _walk(self, state: State, text: str) -> tuple[State, int]:
        if self._compiled > MAX_TRANSITIONS:
            self._forget()
        row, count = self._row(state), 0
        for char in text:
            try:
                row, emitted = row[char]
            except KeyError:
                row, emitted = self._compile(row, char)
            count += emitted
        return row[""], count

    def _states_after(self, before: str) -> set[State]:
        """Return every state whose buffered text lies within ``before``, starting at any byte offset."""
        states = {START_STATE}
        for char in before[SAFE_PREFIX_PATTERN.match(before).end() :]:
            kind, encoded = self._classify(char)
            suffix_states = {
                (kind, encoded[offset + 1 :], "") for offset in range(len(encoded))
            }
            states = {
                START_STATE,
                *suffix_states,
                *(self.run(state, char)[0] for state in states),
            }
        return states

    def _row(self, state: State) -> dict:
        return self._rows.get(state) or self._rows.setdefault(state, {"": state})

    def _compile(self, row: dict, char: str) -> tuple[dict, int]:
        state, emitted = self._step(row[""], char)
        row[char] = self._row(state), emitted
        self._compiled += 1
        return row[char]

    def _forget(self) -> None:
        while self._rows:
            self._rows.popitem()[1].clear()
        self._compiled = 0

    def _step(self, state: State, char: str) -> tuple[State, int]:
        """Assign a character to a pre-token and pass its bytes to the merge step."""
        kind, pending, lookahead = state
        char_kind, encoded = self._classify(char)
        if lookahead.startswith("'"):
            return self._step_in_contraction(lookahead + char)
        if kind == char_kind == SPACE:
            return self._settle(SPACE, pending + self._spell(lookahead), char)
        if kind == char_kind:
            return self._settle(kind, pending + encoded)

        flushed_count = self._count(pending)
        if lookahead == " ":
            return self._settle(
                char_kind, self._spell(lookahead) + encoded, emitted=flushed_count
            )
        flushed_count += self._count(self._spell(lookahead))
        if char_kind == SPACE or char == "'":
            return (char_kind, "", char), flushed_count
        return self._settle(char_kind, encoded, emitted=flushed_count)

    def _step_in_contraction(self, candidate: str) -> tuple[State, int]:
        if candidate in CONTRACTIONS:
            return START_STATE, self._count(self._spell(candidate))
        if any(contraction.startswith(candidate) for contraction in CONTRACTIONS):
            return (OTHER, "", candidate), 0
        state, count = self._settle(OTHER, self._spell("'"))
        for char in candidate[1:]:
            state, emitted = self._step(state, char)
            count += emitted
        return state, count

    def _settle(
        self, kind: int, pending: str, lookahead: str = "", emitted: int = 0
    ) -> tuple[State, int]:
        """Emit the leading tokens that no continuation of the pre-token can change.

        The token covering the next byte can only start where the rest of ``pending`` is a token prefix, and the
        bytes before a token boundary merge independently. Leading tokens shared by all such splits are final.
        """
        if pending in self._token_prefixes:
            return (kind, pending, lookahead), emitted
        split_points = [
            offset
            for offset in range(1, len(pending) + 1)
            if pending[offset:] in self._token_prefixes
        ]
        stable_ends = commonprefix(
            [self._token_ends(pending[:offset]) for offset in split_points]
        )
        return (
            kind,
            pending[stable_ends[-1] :] if stable_ends else pending,
            lookahead,
        ), emitted + len(stable_ends)

    def _count(self, pre_token: str) -> int:
        return len(self._token_ends(pre_token))

    def _token_ends(self, pre_token: str) -> tuple[int, ...]:
        """Apply the merges to a pre-token in rank order and return the end offset of each token."""
        if pre_token not in self._splits:
            if len(self._splits) >= MAX_CACHED_SPLITS:
                self._splits.clear()
            tokens = list(pre_token)
            while ranks := [
                self._ranks.get(pair, math.inf) for pair in pairwise(tokens)
            ]:
                merge_index = ranks.index(min(ranks))
                if ranks[merge_index] == math.inf:
                    break
                tokens[merge_index] += tokens.pop(merge_index + 1)
            self._splits[pre_token] = tuple(accumulate(map(len, tokens)))
        return self._splits[pre_token]

    def _spell(self, text: str) -> str:
        return "".join([self._classify(char)[1] for char in text])

    def _classify(self, char: str) -> tuple[int, str]:
        """Return a character's kind and byte-level encoding, using the Unicode tables of ``tokenizers``."""
        if char not in self._alphabet:
            split = self._splitter.pre_tokenize_str
            examples = {LETTER: "a", NUMBER: "1", OTHER: "!"}
            kind = next(
                (
                    kind
                    for kind, example in examples.items()
                    if len(split(example + char)) == 1
                ),
                SPACE,
            )
            self._alphabet[char] = kind, split(char)[0][0]
        return self._alphabet[char]
