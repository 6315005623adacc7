-- uses: filter_phase
SELECT count(*) AS num_continuous FROM filter_phase
