"""The Kafka reader is configured as a subscriber expects (checked with a recording stand-in)."""

from recordline.sources.messages import kafka_stream


class _Recorder:
    def __init__(self):
        self.calls = {}

    def format(self, name):
        self.calls["format"] = name
        return self

    def option(self, key, value):
        self.calls[key] = value
        return self

    def load(self):
        return self

    def select(self, *cols):
        self.calls["columns"] = cols
        return self


class _Session:
    # a stand-in session whose stream reader records the options it is given
    def __init__(self):
        self.readStream = _Recorder()


def test_kafka_subscription_options():
    s = _Session()
    kafka_stream(s, "b1:9092,b2:9092", starting_offsets="latest", max_offsets_per_trigger=500,
                 extra_options={"minPartitions": "64"})
    c = s.readStream.calls
    assert c["format"] == "kafka"
    assert c["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert c["subscribe"] == ",".join(f"datos-usuarios-zona{i}" for i in range(1, 6))
    assert c["startingOffsets"] == "latest" and c["failOnDataLoss"] == "false"
    assert c["maxOffsetsPerTrigger"] == "500" and c["minPartitions"] == "64"
    assert c["columns"] == ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
