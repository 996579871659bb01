"""Runtime configuration for streaming jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, get_args

from tickengine.sources.topics import StartPosition

StopCondition = Literal["stopped", "caught_up", "end_of_input"]


@dataclass(frozen=True)
class StreamSettings:
    """Source, sink, trigger and rate limit settings for a streaming job.

    Attributes:
        source: The topic to read: a folder, or kafka://host:port/topic.
        sink: The topic or folder to write.
        checkpoint: The job's own checkpoint folder on shared storage; the job resumes from it.
        rejects: The quarantine folder for invalid messages; by default inside the checkpoint.
        start: Whether a new checkpoint begins at the topic's earliest message or after its latest.
        until: Run until stopped, until caught up, or to the end of the input, closing all windows.
        trigger_seconds: The trigger interval; defaults to the job's ``default_trigger_seconds``.
        max_per_batch: The maximum number of messages (Kafka) or files (folder) per batch.
        lateness_seconds: The allowed delay between a message's event time and arrival in the topic.
        publish_seconds: The allowed delay between timestamping a message and it becoming visible.
        retries: The maximum number of consecutive retries of a failed batch before the job fails.
        tolerate_data_loss: Continue if messages are lost unread or appear after their window closes.
        min_tasks: The minimum number of tasks used to decode each batch.
        spark_conf: Spark config overrides that apply only to this job's queries.
    """

    source: str
    sink: str
    checkpoint: str
    rejects: str | None = None
    start: StartPosition = "earliest"
    until: StopCondition = "stopped"
    trigger_seconds: int | None = None
    max_per_batch: int | None = None
    lateness_seconds: int = 30
    publish_seconds: int = 5
    retries: int = 3
    tolerate_data_loss: bool = False
    min_tasks: int | None = None
    spark_conf: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for value, allowed in [
            (self.start, StartPosition),
            (self.until, StopCondition),
        ]:
            if value not in get_args(allowed):
                raise ValueError(f"expected one of {get_args(allowed)}, got {value!r}")
        if self.lateness_seconds < 0 or self.publish_seconds < 1:
            raise ValueError(
                "lateness_seconds must be at least 0, and publish_seconds at least 1"
            )

    @property
    def rejects_folder(self) -> str:
        return self.rejects or f"{self.checkpoint}/set_aside"
