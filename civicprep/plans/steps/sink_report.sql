SELECT CAST(segments AS VARCHAR) AS item, CAST(line_count AS VARCHAR) AS value FROM @quote_segment_histogram
