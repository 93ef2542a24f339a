FROM staged_headers
