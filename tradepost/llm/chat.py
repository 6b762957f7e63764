"""Formatting conversations for training, with attachments and a loss mask.

A turn's content is a list of typed parts. A text part is written as it is,
with control strings escaped; an image, audio or document part becomes a
numbered placeholder, and is recorded with its reference and the number of
tokens the model will see in its place. Each turn becomes one row, so that a
conversation of any length is formatted in parallel; in turn order the rows
are the formatted conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ROLE_END, TURN_END = "<|turn|>", "<|says|>", "<|end|>"
#: Strings that steer common chat models, and their escaped forms; a backslash is doubled first.
CONTROL = {"<|": "<\\|", "<s>": "<\\s>", "</s>": "<\\/s>", "[INST]": "[\\INST]", "[/INST]": "[\\/INST]"}
#: Tokens per unit of an attachment: an image tile, a second of audio, a document page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 1024}

PARTS = "array<struct<kind:string, text:string, ref:string, units:int>>"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for plain, safe in CONTROL.items():
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def text_part(text: Column) -> Column:
    """Content that is a single text; a null is empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(0).alias("units"))).cast(PARTS)


def _flatten(parts: Column) -> Column:
    """The content as one text. Texts that meet are escaped together, as a control string could be split between them."""
    numbered = F.transform(parts, lambda p, i: F.struct(p["kind"].alias("kind"), p["text"].alias("text"), i.alias("at")))

    def visit(state: Column, part: Column) -> Column:
        place = F.concat(F.lit("<|"), part["kind"], F.lit(":"), part["at"].cast("string"), F.lit("|>"))
        attached = F.coalesce(part["kind"].isin(*UNIT_TOKENS), F.lit(False))
        said = F.when(part["kind"] == "text", part["text"])
        return F.struct(F.when(attached, F.concat(state["done"], escape(state["open"]), place)).otherwise(state["done"]).alias("done"),
                        F.when(attached, "").otherwise(F.concat(state["open"], F.coalesce(said, F.lit("")))).alias("open"))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(numbered, start, visit, lambda state: F.concat(state["done"], escape(state["open"])))


def format_turns(turns: DataFrame, content: str = "content", role: str = "role") -> DataFrame:
    """Add formatted, loss_start, loss_length and attachments to every turn.

    The loss mask covers an assistant's content: ``loss_length`` characters of
    ``formatted`` from ``loss_start`` on, counted from 0. ``attachments`` lists
    (position among the parts, kind, ref, tokens). Parts of an unknown kind are
    left out; null content and a null role are empty.
    """
    parts = F.coalesce(F.col(content), F.array().cast(PARTS))
    tokens = F.create_map(*[F.lit(x) for pair in UNIT_TOKENS.items() for x in pair])
    body = _flatten(parts)
    head = F.concat(F.lit(START), escape(F.coalesce(F.col(role), F.lit(""))), F.lit(ROLE_END))
    placed = F.transform(parts, lambda p, i: F.struct(
        i.alias("position"), p["kind"].alias("kind"), p["ref"].alias("ref"), (tokens[p["kind"]] * p["units"]).alias("tokens")))
    said = F.coalesce(F.col(role) == "assistant", F.lit(False))
    return (turns.withColumn("_head", head).withColumn("_body", body)
            .withColumn("formatted", F.concat("_head", "_body", F.lit(TURN_END)))
            .withColumn("loss_start", F.length("_head"))
            .withColumn("loss_length", F.when(said, F.length("_body")).otherwise(0))
            .withColumn("attachments", F.filter(placed, lambda p: p["kind"].isin(*UNIT_TOKENS)))
            .drop("_head", "_body"))


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and text of a formatted turn."""
    role, text = formatted.removeprefix(START).removesuffix(TURN_END).split(ROLE_END, 1)
    return unescape(role), unescape(text)


def digests(formatted: DataFrame, key: str = "conv_id", turn: str = "turn") -> DataFrame:
    """What each formatted conversation says when read back, as lengths and SHA-256 sums.

    A digest takes its turns in order, so a conversation is read by one task;
    the task holds one turn at a time, however long the conversation. Turns
    with equal numbers are taken by role and text, a null number comes first.
    """
    def finish(conv: int | None, state: list) -> tuple:
        n, turns, loss, loss_chars, chars = state
        return conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, text, start, length in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_length")],
                                                 strict=True):
                if state is None or conv != current:
                    if state is not None:
                        done.append(finish(current, state))
                    current, state = conv, [0, hashlib.sha256(), hashlib.sha256(), 0, 0]
                role, said = read_turn(text)
                learned = unescape(text[start:start + length])
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
                state[2].update(learned.encode())
                state[3] += len(learned)
                state[4] += len(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), kinds, strict=True)], names)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(finish(current, state), kinds, strict=True)], names)

    ordered = formatted.select(F.col(key).cast("long").alias("conv_id"), F.col(turn).alias("turn"), "formatted", "loss_start", "loss_length")
    return ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
