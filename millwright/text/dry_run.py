"""Stub language models for dry-running a job without the cost of a real model.

This package does not include a language model. Jobs that take one default to these stubs, which
exercise the prompts, error handling and output tables without generating any new text.
"""

from __future__ import annotations

import hashlib

from millwright.text.prompts import DRAFT_CLOSES, DRAFT_OPENS

MAX_PROMPT_LENGTH = 500


def fingerprint_model(prompt: str) -> str:
    """Return the prompt's SHA-256 digest. Like a real model, reject prompts that are too long."""
    if len(prompt) > MAX_PROMPT_LENGTH:
        raise ValueError(
            f"the prompt has {len(prompt)} characters; the limit is {MAX_PROMPT_LENGTH}"
        )
    return hashlib.sha256(prompt.encode()).hexdigest()


def echo_draft_model(prompt: str) -> str:
    """Return the template draft embedded in the prompt, unchanged."""
    return prompt.partition(DRAFT_OPENS)[2].rpartition(DRAFT_CLOSES)[0]
