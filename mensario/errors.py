"""Exceptions that callers are expected to handle."""


class UsageError(ValueError):
    """The run options are invalid; ``code`` identifies the violated rule."""

    def __init__(self, code: str, detail: str):
        super().__init__(f"{code}: {detail}")
        self.code = code


class UntrustedState(RuntimeError):
    """Stored state is corrupt. Runs abort, as treating it as empty would republish everything."""


class CommitRejected(RuntimeError):
    """Raised by a repository's guard to reject a single commit."""


class DownloadFailed(RuntimeError):
    """A URL could not be downloaded. Unlike a storage error, this fails only the affected month."""
