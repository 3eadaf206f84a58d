"""Names, limits and messages that stored mirrors and their consumers depend on."""

# Conversion settings. Entries written with a different recipe are rebuilt.
RECIPE = "v1|dtype=str|compression=zstd|period=str"
COMPRESSION = "zstd"
PERIOD_COLUMN = "periodo_referencia"

# Months are stored at data/<family>/<period>.parquet in both the repository and the build cache.
DATA_FOLDER = "data"
REPORTS_FOLDER = "_reports"

# Mirror metadata files and their JSON schema version.
MANIFEST_FILE = "manifest.json"
BUILD_INDEX_FILE = "build-index.json"
REGISTRY_FILE = "registry.json"
CARD_FILE = "README.md"
SCHEMA_VERSION = 1

# Commit limits (reaching either closes the commit) and the build cache size warning threshold.
COMMIT_FILES = 25
COMMIT_BYTES = 2 * 1024**3
CACHE_WARNING_BYTES = 5 * 1024**3

# Reasons for uploading or skipping a month, as shown to operators in plans and reports.
NOT_DOWNLOADED = "fonte nao baixada"
NEW = "novo"
SOURCE_CHANGED = "origem mudou"
RECIPE_CHANGED = "conversao mudou"
FORCED = "forcado"
UNCHANGED = "inalterado"
SAMPLED = "amostra"

# Run statuses and exit codes.
STATUS_OK = "CONCLUIDO COM SUCESSO"
STATUS_FAILED = "CONCLUIDO COM FALHAS"
EXIT_OK = 0
EXIT_FAILURES = 1
EXIT_USAGE = 2
