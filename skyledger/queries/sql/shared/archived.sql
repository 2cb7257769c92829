-- uses: named_files
SELECT * FROM named_files WHERE archive_date IS NOT NULL
