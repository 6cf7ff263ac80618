"""A message queue as a replayable Spark stream, and publishing to a queue.

A queue cannot be replayed, while a Spark source must be able to re-read any
micro-batch after a failure. :class:`QueueLandingSource` bridges the two:
every micro-batch is an *epoch*; each of ``consumers`` input partitions of
an epoch drains at most ``max_messages`` deliveries with its own connection and
lands them in the landing folder, from where a retried task re-reads them.

``ack`` chooses when messages are acknowledged. ``"landed"`` (the default) waits
until they are landed, so no failure loses one. ``"auto"`` acknowledges on
delivery: a task that fails before landing loses what it had received.

The landing folder needs a shared file system with atomic renames (a path or a
URI). Every attempt of a task lands a folder of its own name, and only the first
takes its place in the epoch; the others leave their messages unacknowledged, so
the queue delivers them again in a later epoch. A restarted query continues with
the epoch after the highest landed one; a new checkpoint first replays all that
was landed before.

The client library is imported lazily. ``client`` names a factory
``module:function`` (importable, or found in the folder ``client_path``) that receives the source options and returns an object
with ``get() -> (delivery_tag, body bytes, redelivered, correlation_id) | None``,
``pending() -> int`` (messages waiting), ``ack(delivery_tag, multiple)``,
``publish(body bytes)`` and ``close()``. A new epoch is planned only when
messages are waiting, so an idle queue plans no empty micro-batches.
The default factory uses ``pika`` (AMQP).
"""

from __future__ import annotations

import importlib
import json
import logging
import sys
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, DataSourceStreamWriter, DataSourceWriter, InputPartition, WriterCommitMessage

# Functions of this module run in Python workers; ship them by value so that
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

MAX_CONSUMERS, MAX_MESSAGES = 1 << 10, 1 << 20  # of an epoch; they leave 33 bits of a delivery id for the epoch

SCHEMA = (
    "delivery_id bigint, arrived_at timestamp, consumer_tag string, redelivered boolean, "
    "correlation_id string, body binary"
)


def load_client(options: dict):
    """Build a queue client from ``options['client']`` (``module:function``), or AMQP by default."""
    target = options.get("client", "streamenrich.sources.queue:amqp_client")
    module, _, name = target.partition(":")
    extra = options.get("client_path")
    if extra and extra not in sys.path:
        sys.path.insert(0, extra)
    return getattr(importlib.import_module(module), name)(options)


class _AmqpClient:
    def __init__(self, options: dict):
        import pika

        credentials = pika.PlainCredentials(options.get("user", "guest"), options.get("password", "guest"))
        params = pika.ConnectionParameters(
            host=options.get("host", "localhost"),
            port=int(options.get("port", "5672")),
            virtual_host=options.get("virtual_host", "/"),
            credentials=credentials,
        )
        self.connection = pika.BlockingConnection(params)
        self.channel = self.connection.channel()
        self.queue = options["queue"]
        self.auto_ack = options.get("ack") == "auto"

    def pending(self) -> int:
        return self.channel.queue_declare(queue=self.queue, passive=True).method.message_count

    def get(self):
        method, props, body = self.channel.basic_get(self.queue, auto_ack=self.auto_ack)
        if method is None:
            return None
        return method.delivery_tag, body, method.redelivered, getattr(props, "correlation_id", None)

    def ack(self, tag, multiple=False):
        self.channel.basic_ack(tag, multiple=multiple)

    def publish(self, body: bytes):
        self.channel.basic_publish(exchange="", routing_key=self.queue, body=body)

    def close(self):
        self.connection.close()


def amqp_client(options: dict):
    return _AmqpClient(options)


class _Epoch(InputPartition):
    def __init__(self, epoch: int, consumer: int):
        self.epoch = epoch
        self.consumer = consumer


def file_system(path: str):
    """The file system of a path or URI, and the path inside it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


class QueueLandingReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.landing = self.options["landing"].rstrip("/")
        self.consumers = int(self.options.get("consumers", "1"))
        self.max_messages = int(self.options.get("max_messages", "10000"))
        if self.consumers > MAX_CONSUMERS or self.max_messages > MAX_MESSAGES:
            raise ValueError(f"at most {MAX_CONSUMERS} consumers and {MAX_MESSAGES} max_messages")
        if self.options.get("ack", "landed") not in ("landed", "auto"):
            raise ValueError("ack is 'landed' or 'auto'")
        self.epoch = self.next_epoch()

    def next_epoch(self) -> int:
        from pyarrow.fs import FileSelector

        files, root = file_system(self.landing)
        names = [info.base_name for info in files.get_file_info(FileSelector(root, allow_not_found=True))]
        return max((int(name.removeprefix("epoch=")) + 1 for name in names if name.startswith("epoch=")), default=0)

    def initialOffset(self):
        return {"epoch": 0}

    def latestOffset(self):
        client = load_client(self.options)
        try:
            waiting = client.pending()
        finally:
            client.close()
        if waiting > 0:
            self.epoch += 1
        return {"epoch": self.epoch}

    def partitions(self, start, end):
        # After a restart the interrupted epoch is planned again before any new one.
        self.epoch = max(self.epoch, end["epoch"])
        return [_Epoch(e, c) for e in range(start["epoch"], end["epoch"]) for c in range(self.consumers)]

    def read(self, partition: _Epoch):
        place = f"{self.landing}/epoch={partition.epoch:012d}/consumer={partition.consumer}"
        if not landed_files(place):
            land_batch(self.options, place, partition.epoch, partition.consumer, self.max_messages)
        for path in landed_files(place):
            files, _ = file_system(place)
            with files.open_input_stream(path) as handle:
                lines = handle.read().decode("utf-8").splitlines()
            for line in lines:
                rec = json.loads(line)
                yield (
                    rec["delivery_id"],
                    datetime.fromtimestamp(rec["arrived_us"] / 1e6, tz=timezone.utc),
                    rec["consumer_tag"],
                    rec["redelivered"],
                    rec["correlation_id"],
                    bytes.fromhex(rec["body"]),
                )

    def commit(self, end):
        """Nothing to do: deliveries were acknowledged when they were landed, or before."""


def landed_files(place: str) -> list[str]:
    from pyarrow.fs import FileSelector, FileType

    files, root = file_system(place)
    return [info.path for info in files.get_file_info(FileSelector(root, allow_not_found=True)) if info.type == FileType.File]


def land_batch(options: dict, place: str, epoch: int, consumer: int, max_messages: int) -> bool:
    """Drain up to ``max_messages`` deliveries and land them in ``place``; False if another attempt was first."""
    client = load_client(options)
    tag = f"{options.get('consumer_prefix', 'consumer')}-{consumer}"
    lines, last_tag = [], None
    try:
        while len(lines) < max_messages and (got := client.get()) is not None:
            last_tag, body, redelivered, correlation_id = got
            record = {
                "delivery_id": (epoch * MAX_CONSUMERS + consumer) * MAX_MESSAGES + len(lines),
                "arrived_us": int(time.time() * 1e6),
                "consumer_tag": tag,
                "redelivered": bool(redelivered),
                "correlation_id": correlation_id,
                "body": bytes(body).hex(),
            }
            lines.append(json.dumps(record) + "\n")
        files, target = file_system(place)
        attempt = uuid.uuid4().hex
        parent = target.rsplit("/", 1)[0]
        own = f"{parent}/_attempt-{attempt}"
        files.create_dir(own, recursive=True)
        with files.open_output_stream(f"{own}/{attempt}.jsonl") as handle:
            handle.write("".join(lines).encode("utf-8"))
        try:
            files.move(own, target)
        except OSError:
            if not landed_files(place):
                raise
        # Some file systems move a folder into an existing one instead of refusing.
        first = f"{attempt}.jsonl" in {path.rsplit("/", 1)[1] for path in landed_files(place)}
        if first and last_tag is not None and options.get("ack") != "auto":
            client.ack(last_tag, multiple=True)
    finally:
        client.close()
    return first


class QueueLandingSource(DataSource):
    """``spark.readStream.format("queue_landing")``: options ``landing``, ``queue``, ``client`` and connection settings."""

    @classmethod
    def name(cls):
        return "queue_landing"

    def schema(self):
        return SCHEMA

    def streamReader(self, schema):
        return QueueLandingReader(self.options)


def read_queue_stream(spark, **options) -> DataFrame:
    """Register the source and return the stream of landed deliveries."""
    spark.dataSource.register(QueueLandingSource)
    reader = spark.readStream.format("queue_landing")
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


@dataclass
class Sent(WriterCommitMessage):
    """What one task published."""

    messages: int


class ReplyWriter(DataSourceWriter):
    """Publishes the texts of a one-column table, each as one message without properties, over one connection per task."""

    def __init__(self, options: dict):
        self.options = dict(options)

    def write(self, iterator: Iterator[Row]) -> Sent:
        client, messages = load_client(self.options), 0
        try:
            for row in iterator:
                client.publish(row[0].encode("utf-8"))
                messages += 1
        finally:
            client.close()
        return Sent(messages)

    def commit(self, messages: list[Sent | None]) -> None:
        log.info("published %d messages to %s", sum(sent.messages for sent in messages if sent), self.options.get("queue"))

    def abort(self, messages: list[Sent | None]) -> None:
        # A message can't be taken back; clients tell repeats by the corr_id in the body.
        sent = sum(sent.messages for sent in messages if sent)
        log.warning("publishing to %s failed after %d messages; they will be sent again", self.options.get("queue"), sent)


class ReplyStreamWriter(ReplyWriter, DataSourceStreamWriter):
    """The same for every micro-batch of a stream."""

    def commit(self, messages: list[Sent | None], batchId: int) -> None:
        super().commit(messages)

    def abort(self, messages: list[Sent | None], batchId: int) -> None:
        super().abort(messages)


class ReplyQueueSink(DataSource):
    """``write`` and ``writeStream`` in format ``reply_queue``: options ``queue``, ``client`` and connection settings."""

    @classmethod
    def name(cls):
        return "reply_queue"

    def schema(self):
        return "value string"

    def writer(self, schema, overwrite: bool) -> ReplyWriter:
        return ReplyWriter(self.options)

    def streamWriter(self, schema, overwrite: bool) -> ReplyStreamWriter:
        return ReplyStreamWriter(self.options)


def publish(df: DataFrame, column: str = "value", **options) -> None:
    """Publish each text of ``column`` as one message.

    A retried task can publish a reply again, which clients absorb by
    de-duplicating on the body's corr_id.
    """
    df.sparkSession.dataSource.register(ReplyQueueSink)
    df.select(column).write.format("reply_queue").mode("append").options(**{key: str(value) for key, value in options.items()}).save()


def start_publishing(replies: DataFrame, checkpoint_dir: str, column: str = "value", **options):
    """Publish each text of a stream of replies, such as the files that a streaming job writes so far."""
    replies.sparkSession.dataSource.register(ReplyQueueSink)
    options = {key: str(value) for key, value in options.items()} | {"checkpointLocation": checkpoint_dir}
    return replies.select(column).writeStream.format("reply_queue").options(**options).trigger(availableNow=True).start()
