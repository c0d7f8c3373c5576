"""Chat template and tokenizer, with escaping to prevent injection of turn delimiters."""

import base64
import os
import re
from pathlib import Path

import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Opening and closing turn delimiters for each standard role.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Delimiters for any other role: before the role name, before the text and after the text.
FALLBACK_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
SPECIAL_TOKENS = (
    *(token for delimiters in ROLE_DELIMITERS.values() for token in delimiters),
    *FALLBACK_DELIMITERS,
)

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPECIAL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, SPECIAL_TOKENS))})")
_ESCAPED_SPECIAL_TOKENS = {
    token: f"{token[0]}\\{token[1:]}" for token in SPECIAL_TOKENS
}
_ESCAPE_PATTERN = re.compile(r"\\(.)")
_LONG_RUN_PATTERN = re.compile(r"(\S{1000}|\s{1000})")
_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in ROLE_DELIMITERS.items()
}


def escape(text: str) -> str:
    r"""Escape backslashes and special tokens with a backslash: ``</s>`` becomes ``<\/s>``."""
    return _SPECIAL_TOKEN_PATTERN.sub(
        lambda match: _ESCAPED_SPECIAL_TOKENS[match[0]], text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening delimiter, escaped text and closing delimiter."""
    role_prefix, text_prefix, suffix = FALLBACK_DELIMITERS
    opening, closing = ROLE_DELIMITERS.get(role) or (
        role_prefix + escape(role) + text_prefix,
        suffix,
    )
    return opening, escape(text), closing


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one (role, text) pair per turn."""
    parts = _SPECIAL_TOKEN_PATTERN.split(formatted)
    turns = []
    for before, delimiter, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if delimiter in _ROLE_BY_OPENING_DELIMITER:
            turns.append((_ROLE_BY_OPENING_DELIMITER[delimiter], unescape(after)))
        elif delimiter == FALLBACK_DELIMITERS[1]:
            turns.append((unescape(before), unescape(after)))
    return turns


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a file of byte-level BPE ranks and append the special tokens.

    The path defaults to ``DEFAULT_VOCABULARY`` in the directory given by TOKENIZER_DIR.
    """
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    entries = map(bytes.split, vocab_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    special_tokens = {
        token: token_id
        for token_id, token in enumerate(SPECIAL_TOKENS, max(ranks.values()) + 1)
    }
    return tiktoken.Encoding(
        vocab_path.stem,
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def encode(tokenizer: tiktoken.Encoding, formatted: str) -> list[int]:
    """Tokenize formatted text, chunking very long runs that would overflow the split regex."""
    tokens = []
    for part in _SPECIAL_TOKEN_PATTERN.split(formatted):
        if part in SPECIAL_TOKENS:
            tokens.append(tokenizer.encode_single_token(part))
        elif part:
            for chunk in _LONG_RUN_PATTERN.split(part):
                tokens += tokenizer.encode_ordinary(chunk)
    return tokens
