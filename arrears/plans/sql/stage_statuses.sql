SELECT codSituacaoCDA, nomSituacaoCDA, tipoSituacao FROM status_feed
