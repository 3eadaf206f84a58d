SELECT file_id, file_uri, size_bytes, line_count, digest AS source_sha256 FROM files
