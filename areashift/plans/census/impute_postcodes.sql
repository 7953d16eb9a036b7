-- uses: usable_census
SELECT premises_seq, activity_seq, year, cod_postal, imputed FROM usable_census
