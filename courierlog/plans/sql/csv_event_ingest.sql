-- uploads: typed good rows of every upload, header lines skipped.
SELECT * FROM good
