-- uses: archived
SELECT * FROM archived WHERE archive_date = (SELECT max(archive_date) FROM archived)
