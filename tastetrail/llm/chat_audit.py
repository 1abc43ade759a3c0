"""Checksums for verifying that formatted conversations preserve the content of their source turns."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import tee

from pyspark.sql import DataFrame

from tastetrail.llm.batches import map_groups
from tastetrail.llm.chat import ChatTemplate

DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, valid boolean"


def parse_and_digest(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_turns`` by its markers and compute digests for each conversation.

    ``turns_sha256`` hashes each parsed turn as role, line feed, text, line feed. ``loss_sha256`` hashes all
    text included in the loss, unescaped. Lengths are in code points. An injected turn raises an error.
    Partial digests cannot be merged, so each conversation is streamed through one task, turn by turn.
    """

    def digest_conversation(turns: Iterator[tuple]) -> Iterator[tuple]:
        turns, turns_to_parse = tee(turns)
        parsed = template.parse(
            segment["text"] for turn in turns_to_parse for segment in turn.segments
        )
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        valid = True
        for turn, (role, text) in zip(turns, parsed, strict=True):
            loss_text = template.unescape(
                "".join(segment["text"] for segment in turn.segments if segment["loss"])
            )
            turns_hash.update(f"{role}\n{text}\n".encode())
            loss_hash.update(loss_text.encode())
            n_turns += 1
            loss_chars += len(loss_text)
            formatted_chars += sum(len(segment["text"]) for segment in turn.segments)
            valid &= turn.allowed
        yield turn.conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, valid

    schema = f"conv_id {formatted_df.schema['conv_id'].dataType.simpleString()}, {DIGEST_SCHEMA}"
    turns_df = formatted_df.select("conv_id", "position", "allowed", "segments")
    return map_groups(
        turns_df, ["conv_id"], digest_conversation, schema, order=["position"]
    )
