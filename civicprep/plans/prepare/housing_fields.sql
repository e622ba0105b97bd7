-- Numbered housing lines other than headers, with their fields as the list f, which counts from 1.
SELECT *, @plain_cut(line) AS f FROM $1 WHERE f[1] <> 'INDEX'
