"""Session-level tuning options. Only ``MAX_RECORD_BYTES`` can affect results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Chunk size for counting lines: in line numbers for a table, or in bytes for a file.
CHUNK_LINES = Setting("spark.mensario.chunkLines", 1024)
CHUNK_BYTES = Setting("spark.mensario.chunkBytes", 256 * 1024)
# Size of the parts (input splits) used to distribute a file across tasks.
PART_BYTES = Setting("spark.mensario.partBytes", 32 * 1024**2)
# Source bytes per core in each wave, the batch after which a run checkpoints its progress.
WAVE_BYTES_PER_CORE = Setting("spark.mensario.waveBytesPerCore", 1024**3)
# A record must fit in a single Spark value, and several copies must fit in task memory.
MAX_RECORD_BYTES = Setting("spark.mensario.maxRecordBytes", 256 * 1024**2)
# Limits concurrent downloads so that a large cluster doesn't overload the portal.
MAX_CONNECTIONS = Setting("spark.mensario.maxConnections", 64)

# Output directory for findings; defaults to a location under spark.checkpoint.dir.
REPORT_FOLDER = "spark.mensario.reportDir"
