"""DataFrame -> DataFrame steps: windows, rankings, Silver and Gold checks, extraction."""
