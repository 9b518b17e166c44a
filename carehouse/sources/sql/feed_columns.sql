-- The columns of each feed.
SELECT 'certificates' AS feed,
       unnest(['id', 'nombre', 'email', 'edad', 'ciudad', 'fecha_nacimiento', 'numero_certificado', 'sexo']) AS name
UNION ALL
SELECT 'terms', unnest(['id', 'certificate_number', 'fecha_inicio_vigencia', 'fecha_fin_periodo'])
UNION ALL
SELECT 'consultas', unnest(['id', 'certificate_number', 'fecha_consulta', 'specialty', 'placed_by', 'closure'])
UNION ALL
SELECT 'claims', unnest(['siniestro', 'state', 'cie10', 'diagnosis', 'fecha_ocurrido', 'fecha_pago',
                         'fecha_primergasto', 'ocurrido', 'pagos', 'coaseguro', 'ivarec', 'deducible', 'causa',
                         'cve_mes', 'mes_cont', 'tipo_pago', 'clasf_prov', 'numcertificado'])
