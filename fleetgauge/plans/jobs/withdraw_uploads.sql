-- uses: process_job[reading_lines=sound_uploads]
SELECT * FROM process_job
